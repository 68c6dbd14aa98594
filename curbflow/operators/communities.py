"""Community detection on grid cells: finding groups whose internal edges hold most of the graph's weight.

As in `cell_graphs`, the edges are not reshuffled and only tables with one row per cell are broadcast.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from curbflow.functions.geo import zone_id
from curbflow.scratch import cached, truncate_lineage


def detect_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return each `cell` with its `degree` and a `community` optimized for modularity. Edge direction is ignored.

    Starting from the grid's zones, single cells and then whole communities are greedily reassigned,
    as in the Louvain method, until a cycle improves modularity by less than `min_gain`. Assignments
    are based on integer sums and hashes, so the result does not depend on partitioning.
    """
    # A zero-weight self-loop makes each cell's current community one of its candidates.
    symmetrize_expr = "stack(4, source, target, weight, target, source, weight, source, source, 0L, target, target, 0L)"
    adjacency = (
        edges.selectExpr(f"{symmetrize_expr} AS (cell, other, weight)")
        .repartition("cell")
        .groupBy("cell", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    with cached(adjacency):
        total_degree = adjacency.agg(F.sum("weight")).first()[0]
        degrees = adjacency.groupBy("cell").agg(F.sum("weight").alias("degree"))
        zones = _with_community_volumes(
            degrees.withColumn("community", zone_id("cell"))
        )
        return (
            _optimize_modularity(adjacency, zones, total_degree, min_gain)
            if total_degree
            else zones
        ).drop("volume")


def _optimize_modularity(
    adjacency: DataFrame, labels: DataFrame, total_degree: int, min_gain: float
) -> DataFrame:
    modularity = _compute_modularity(adjacency, labels, total_degree)
    seeds = itertools.count()
    while True:
        candidate = labels
        for unit_col in ("cell", "cell", "community"):
            candidate = _reassign_communities(
                adjacency, candidate, unit_col, total_degree, next(seeds)
            )
        gain = _compute_modularity(adjacency, candidate, total_degree) - modularity
        if gain > 0:
            labels, modularity = candidate, modularity + gain
        if gain < min_gain:
            return labels


def _with_community_volumes(labels: DataFrame) -> DataFrame:
    return truncate_lineage(
        labels.withColumn(
            "volume", F.sum("degree").over(Window.partitionBy("community"))
        )
    )


def _join_community_labels(adjacency: DataFrame, labels: DataFrame) -> DataFrame:
    other_labels = labels.toDF(
        "other", *(f"other_{name}" for name in labels.columns[1:])
    )
    return adjacency.join(broadcast(labels), "cell").join(
        broadcast(other_labels), "other"
    )


def _compute_modularity(
    adjacency: DataFrame, labels: DataFrame, total_degree: int
) -> float:
    is_internal = (col("community") == col("other_community")).cast("int")
    modularity = (
        F.sum(col("weight") * (is_internal - col("volume") / total_degree))
        / total_degree
    )
    return round(
        _join_community_labels(adjacency, labels).agg(modularity).first()[0], 9
    )


def _reassign_communities(
    adjacency: DataFrame, labels: DataFrame, unit_col: str, total_degree: int, seed: int
) -> DataFrame:
    """Move a hash-sampled half of the units to their best community. Moving all at once would only swap labels."""
    degree_col, other_unit_col = (
        ("degree", "other") if unit_col == "cell" else ("volume", "other_community")
    )
    candidates = (
        _join_community_labels(adjacency, labels)
        .filter(xxhash64(unit_col, lit(seed)) > 0)
        .withColumn("is_home", col("community") == col("other_community"))
        .groupBy(unit_col, degree_col, "other_community", "other_volume", "is_home")
        .agg(
            F.sum(
                when(col(unit_col) == col(other_unit_col), 0).otherwise(col("weight"))
            ).alias("pull")
        )
    )
    volume_without_unit = col("other_volume") - when(
        col("is_home"), col(degree_col)
    ).otherwise(0)
    gain = col("pull") - col(degree_col) * (volume_without_unit / total_degree)
    best_community = max_by(
        "other_community", struct(gain, "is_home", "other_community")
    )
    moves = labels.join(
        broadcast(candidates.groupBy(unit_col).agg(best_community.alias("choice"))),
        unit_col,
        "left",
    )
    return _with_community_volumes(
        moves.select(
            "cell", "degree", coalesce("choice", "community").alias("community")
        )
    )
