"""Compare the skew-resistant operators with naive reference implementations."""

import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lit,
    sort_array,
    spark_partition_id,
)

from curbflow.operators import joins, ordered
from curbflow.operators.cell_graphs import find_shortest_paths, compute_pagerank
from curbflow.operators.communities import detect_communities
from curbflow.operators.components import connected_components
from curbflow.operators.matching import match_nearby, find_maximal_matching
from curbflow.operators.nearest import find_nearest_offers
from curbflow.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_sum,
    max_before,
    lag_value,
    sum_before,
)
from curbflow.operators.quantiles import percentile, rank_values
from curbflow.operators.spells import merge_intervals
from tests.comparing import assert_same_rows
from tests.reads import count_records_read_per_stage

SEEKER_SCHEMA = (
    "seeker bigint, seeker_owner int, at_s bigint, seeker_lon float, seeker_lat float"
)
OFFER_SCHEMA = (
    "offer bigint, owner int, from_s bigint, until_s bigint, lon float, lat float"
)
EDGE_SCHEMA = "source int, target int, weight bigint"


def generate_skewed_rows(
    spark,
    key_expr: str = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END",
):
    """Generate rows with skewed keys, where most rows also share one timestamp."""
    time_expr = "if(id % 10 < 7, 0, hash(id) % 50) AS t"
    return spark.range(30000).selectExpr(
        f"{key_expr} AS key", time_expr, "id", "hash(id, 1) % 99 AS v"
    )


@pytest.mark.parametrize(
    "keys, has_cuts", [(["key"], True), ([], True), (["key", "v"], False)]
)
def test_ordered_groups_match_window_functions(spark, keys, has_cuts):
    df = generate_skewed_rows(spark)
    groups = OrderedGroups(df, keys, ["t", "id"])
    assert bool(groups.cuts) == has_cuts
    actual = groups.annotate(
        a=sum_before("v"),
        b=max_before(F.hash("id")),
        c=group_sum("v"),
        d=lag_value("v"),
        e=lead_value("v"),
    )
    partition_clause = f"PARTITION BY {', '.join(keys) or 'true'}"
    preceding_window = f"{partition_clause} ORDER BY t, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected = df.selectExpr(
        "*",
        f"coalesce(sum(v) OVER ({preceding_window}), 0) AS a",
        f"max(hash(id)) OVER ({preceding_window}) AS b",
        f"sum(v) OVER ({partition_clause}) AS c",
        f"lag(v) OVER ({partition_clause} ORDER BY t, id) AS d",
        f"lead(v) OVER ({partition_clause} ORDER BY t, id) AS e",
    )
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_ordered_groups_distribute_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    numbered = OrderedGroups(
        generate_skewed_rows(spark), ["key"], ["t", "id"]
    ).annotate(n=sum_before(lit(1)))
    partition_sizes = numbered.groupBy(spark_partition_id()).agg(
        count_if(col("n") >= 0).alias("rows")
    )
    assert max(row.rows for row in partition_sizes.collect()) < 30000 / 10


def test_ordered_groups_with_known_sizes_rescan_only_large_groups(spark, tmp_path):
    is_large = expr("key IS NULL OR key = 'hot'")
    generate_skewed_rows(spark).withColumn("is_large", is_large).write.parquet(
        f"{tmp_path}/rows", partitionBy="is_large"
    )
    df = spark.read.parquet(f"{tmp_path}/rows")
    sizes = spark.createDataFrame(df.groupBy("key").count().toArrow())
    results = []

    def annotate(**kwargs) -> None:
        groups = OrderedGroups(df, ["key"], ["t", "id"], **kwargs)
        assert (
            len({split_point["_group"] for split_point in groups.cuts}) == 2
            and len(groups.cuts) > 15
        )
        results.append(groups.annotate(a=sum_before("v"), b=lead_value("v")).toArrow())

    assert sorted(
        count_records_read_per_stage(spark, lambda: annotate(sizes=sizes))
    ) == [20000, 20000, 30000]
    annotate()
    assert_same_rows(*results)


def test_ordered_groups_scale_to_many_split_points(spark, monkeypatch):
    monkeypatch.setattr(ordered, "STRETCHES_PER_TASK", ordered.MAX_SPLIT_POINTS)
    monkeypatch.setattr(ordered, "SAMPLES_PER_STRETCH", 1)
    start_time = time.monotonic()
    groups = OrderedGroups(spark.range(30000), [], ["id"])
    numbered = groups.annotate(n=sum_before(lit(1))).toArrow()
    assert len(groups.cuts) > 15000 and numbered["n"] == numbered["id"]
    assert time.monotonic() - start_time < 90


@pytest.mark.parametrize("most_salted_keys", [4, 10000])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, most_salted_keys):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 15)
    monkeypatch.setattr(joins, "MOST_SALTED_KEYS", most_salted_keys)
    skewed_df = generate_skewed_rows(spark)
    small_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("unused", 5)],
        "key string, n int",
    )
    assert_same_rows(
        joins.salted_join(skewed_df, small_df, ["key"]).toArrow(),
        skewed_df.join(small_df, "key").toArrow(),
    )


def test_percentiles_are_exact(spark):
    df = generate_skewed_rows(spark).selectExpr("key", "hash(id) % 5000 AS v")
    ranked = rank_values(df, ["key"], "v")
    values_by_key = {
        row.key: sorted(row.all)
        for row in df.groupBy("key").agg(collect_list("v").alias("all")).collect()
    }
    percents = (1, 50, 99, 100)
    percentiles = ranked.groupBy("key").agg(*(percentile("v", p) for p in percents))
    actual = {key: quantiles for key, *quantiles in percentiles.collect()}
    assert actual == {
        key: [values[math.ceil(len(values) * p / 100) - 1] for p in percents]
        for key, values in values_by_key.items()
    }


def test_merge_intervals_splits_at_exact_gap_threshold(spark):
    intervals = spark.createDataFrame(
        [(-25, -20), (-11, 50), (0, 1), (59, 59), (69, 70)], "start bigint, end bigint"
    )
    merged = merge_intervals(
        intervals.selectExpr("'a' AS key", "*", "1 AS n"), ["key"], gap=10, sums=["n"]
    )
    assert sorted(map(tuple, merged.collect())) == [("a", -25, 59, 4), ("a", 69, 70, 1)]


def test_connected_components_of_path_star_pair_and_self_loop(spark):
    expected = [list(range(1500)), list(range(2000, 3000)), [5000, 5001], [6000]]
    path_edges = zip(expected[0], expected[0][1:])
    star_edges = [(2500, leaf) for leaf in expected[1]]
    edges = [*path_edges, *star_edges, (5001, 5000), (5000, 5001), (6000, 6000)]
    random.Random(0).shuffle(edges)
    labelled = connected_components(
        spark.createDataFrame(edges, "a int, b int"), edges_per_block=40
    )
    components = (
        labelled.groupBy("component")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .collect()
    )
    assert sorted(row.nodes for row in components) == expected
    assert all(row.component in row.nodes for row in components)


def generate_clustered_inputs(num_rows: int) -> tuple[list[tuple], list[tuple]]:
    """Generate seekers and offers in two dense clusters, at one exact point, and scattered nearby."""
    rng = random.Random(4)

    def sample_point() -> tuple[float, float]:
        lon, stddev = rng.choice(
            [(-73.98, 0), (-73.9801, 0.00002), (-73.9755, 0.0004), (-73.98, 0.006)]
        )
        return float(np.float32(lon + rng.gauss(0, stddev))), float(
            np.float32(40.75 + rng.gauss(0, stddev))
        )

    def sample_owner() -> int:
        return rng.choice([0, rng.randrange(30)])

    seekers = [
        (n, sample_owner(), rng.randrange(-150, 350), *sample_point())
        for n in range(num_rows)
    ]
    start_times = [rng.choice([0, rng.randrange(-100, 200)]) for _ in range(num_rows)]
    offers = [
        (
            n,
            sample_owner(),
            s,
            s + rng.choice([0, 100, rng.randrange(100)]),
            *sample_point(),
        )
        for n, s in enumerate(start_times)
    ]
    return seekers, offers


def find_candidate_pairs(
    seekers: list[tuple], offers: list[tuple], radius: float
) -> list[tuple]:
    pairs = []
    for seeker, seeker_owner, at_s, seeker_lon, seeker_lat in seekers:
        for offer, owner, from_s, until_s, lon, lat in offers:
            dx = (seeker_lon - lon) * 84300
            dy = (seeker_lat - lat) * 111000
            distance_m = math.sqrt(dx * dx + dy * dy)
            if (
                from_s <= at_s <= until_s
                and owner != seeker_owner
                and distance_m <= radius
            ):
                pairs.append((seeker, distance_m, offer, from_s))
    return pairs


@pytest.mark.parametrize("sparse", [3, 10000])
def test_nearest_offers_match_brute_force(spark, sparse):
    seekers, offers = generate_clustered_inputs(900)
    expected = {
        pair[0]: pair
        for pair in sorted(find_candidate_pairs(seekers, offers, 400), reverse=True)
    }
    input_dfs = spark.createDataFrame(seekers, SEEKER_SCHEMA), spark.createDataFrame(
        offers, OFFER_SCHEMA
    )
    assert sorted(
        map(tuple, find_nearest_offers(*input_dfs, 400, 100, sparse).collect())
    ) == sorted(expected.values())


def assert_maximal_matching(matches: list, candidate_pairs: set[tuple]) -> None:
    seekers = {row.seeker for row in matches}
    offers = {row.offer for row in matches}
    assert len(matches) == len(seekers) == len(offers)
    assert {(row.seeker, row.offer) for row in matches} <= candidate_pairs
    assert all(
        seeker in seekers or offer in offers for seeker, offer in candidate_pairs
    )


def test_matching_is_maximal(spark):
    rng = random.Random(5)
    edges = {
        (rng.choice([0, rng.randrange(300)]), rng.randrange(200)) for _ in range(1500)
    }
    matches = find_maximal_matching(
        spark.createDataFrame(list(edges), "seeker int, offer int")
    )
    assert_maximal_matching(matches.collect(), edges)


def test_matching_is_maximal_with_small_lane_width(spark):
    seekers, offers = generate_clustered_inputs(500)
    input_dfs = spark.createDataFrame(seekers, SEEKER_SCHEMA), spark.createDataFrame(
        offers, OFFER_SCHEMA
    )
    candidate_pairs = {
        (seeker, offer)
        for seeker, _, offer, _ in find_candidate_pairs(seekers, offers, 400)
    }
    assert_maximal_matching(
        match_nearby(*input_dfs, 400, 100, lane_width=4).collect(), candidate_pairs
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 0, 3), (1, 1, 1)],
        [(0, 1, 2), (1, 0, 1), (2, 0, 5), (2, 2, 5), (2, 3, 1), (4, 4, 9)],
    ],
)
def test_pagerank_matches_stationary_distribution(spark, edges):
    num_nodes = max(max(source, target) for source, target, _ in edges) + 1
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    ranks = (
        compute_pagerank(spark.createDataFrame(edges, EDGE_SCHEMA))
        .orderBy("cell")
        .collect()
    )
    assert [row.share for row in ranks] == pytest.approx(expected, rel=1e-7)


def test_shortest_paths_have_no_hop_limit_and_break_ties_by_hop_count(spark):
    edges = [
        *((cell, cell + 1, 10) for cell in range(15)),
        (0, 2, 20),
        (0, 15, 151),
        (99, 0, 1),
    ]
    paths = find_shortest_paths(
        spark.createDataFrame(edges, EDGE_SCHEMA),
        spark.createDataFrame([(0,)], "cell int"),
    )
    assert sorted(map(tuple, paths.collect())) == [
        (cell, 10 * cell, cell - (cell >= 2)) for cell in range(16)
    ]


def test_community_detection_ignores_cell_location(spark):
    expected = [list(range(first_cell, 60000, 3011)) for first_cell in (0, 1, 2)]
    edges = [
        (a, b, 3) for clique in expected for a in clique for b in clique if a < b
    ] + [(0, 1, 1), (1, 2, 1)]
    cells = detect_communities(spark.createDataFrame(edges, EDGE_SCHEMA))
    communities = cells.groupBy("community").agg(sort_array(collect_list("cell")))
    assert sorted(row[1] for row in communities.collect()) == expected
