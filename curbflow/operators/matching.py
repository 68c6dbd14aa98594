"""Maximal bipartite matching: pairing seekers with offers until no eligible pair has both sides unmatched."""

import itertools
import sys
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from curbflow.functions.geo import (
    METRES_PER_LAT,
    METRES_PER_LON,
    metres_east,
    metres_north,
)
from curbflow.operators.nearest import (
    DISTANCE_TOLERANCE,
    to_region_members,
    index_offers,
    index_seekers,
    find_nearest_in_block,
    find_nearest_offers,
    filter_eligible_in_block,
    filter_eligible_pairs,
)
from curbflow.operators.regions import (
    Members,
    find_oversized_regions,
    map_regions,
    expand_ranges,
)
from curbflow.scratch import RollingMaterializer, materialize, temporary_tables

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANE_WIDTH = 64

TILE_KEY = ["slot", "tile_x", "tile_y"]

# Region length in search radii, and number of grids, each offset by a quarter of a region. Along each of the three
# axes, a row is near a boundary in at most one grid, so in at least one grid it is clear of all boundaries.
_REGION_REACHES, _GRIDS = 10, 4

# Cap on the average number of offers tried per seeker in a pass over a region, and passes between exact searches.
_TRIES_PER_SEEKER, _PASSES_PER_SEARCH = 8, 5


def find_maximal_matching(edges: DataFrame) -> DataFrame:
    """Select (`seeker`, `offer`) edges so that no member is matched twice and no further edge can be added.

    In each pass, every seeker proposes along one edge and every offer accepts one proposal. Hash-based
    priorities spread the proposals, so few passes are needed, and make the result deterministic.
    """
    edge_materializer = RollingMaterializer()
    edges = edge_materializer.store(edges)
    matches = [edges.limit(0)]
    while not edges.isEmpty():
        priority = xxhash64("seeker", "offer", lit(len(matches)))
        proposals = edges.groupBy("seeker").agg(
            min_by("offer", priority).alias("offer")
        )
        accepted = materialize(
            proposals.groupBy("offer").agg(min_by("seeker", priority).alias("seeker"))
        )
        edges = edge_materializer.store(
            edges.join(accepted, "seeker", "left_anti").join(
                accepted, "offer", "left_anti"
            )
        )
        matches.append(accepted)
    return reduce(DataFrame.unionByName, matches)


def match_nearby(
    seekers: DataFrame,
    offers: DataFrame,
    radius: float,
    slot_secs: int,
    lane_width: int = LANE_WIDTH,
) -> DataFrame:
    """Return a maximal matching of seekers to open offers within `radius`, eligible as in `find_nearest_offers`.

    If any tile is dense on both sides, rows are first matched within regions, without shuffling or storing
    candidate pairs. Remaining hot tiles are salted into hash buckets (lanes) and joined only within a lane,
    which keeps the number of pairs linear. Unmatched rows are retried with fewer lanes, after an exact
    search has dropped the seekers with no eligible offer left. The last attempt needs no salting, so no
    eligible pair is missed.
    """
    matches, nearest = [], None
    offer_materializer = RollingMaterializer()
    seeker_materializer = RollingMaterializer()
    nearest_materializer = RollingMaterializer()
    for attempt in itertools.count():
        pairs, is_exhaustive = _build_candidate_pairs(
            *_assign_tiles(seekers, offers, radius, slot_secs), lane_width, attempt
        )
        if attempt == 0 and not is_exhaustive:
            matches, seekers, offers = _match_in_regions(
                seekers, offers, radius, slot_secs
            )
            continue
        pairs = filter_eligible_pairs(pairs, radius).select("seeker", "offer")
        matches.append(
            find_maximal_matching(pairs if nearest is None else pairs.union(nearest))
        )
        if is_exhaustive:
            return reduce(DataFrame.unionByName, matches)
        offers = offer_materializer.store(
            offers.join(matches[-1], "offer", "left_anti")
        )
        seekers = seekers.join(matches[-1], "seeker", "left_anti")
        with temporary_tables():
            nearest = nearest_materializer.store(
                find_nearest_offers(seekers, offers, radius, slot_secs).select(
                    "seeker", "offer"
                )
            )
        seekers = seeker_materializer.store(
            seekers.join(nearest, "seeker", "left_semi")
        )


def _match_in_regions(
    seekers: DataFrame, offers: DataFrame, radius: float, slot_secs: int
) -> tuple[list[DataFrame], DataFrame, DataFrame]:
    """Return the matches from each offset grid of regions, and the unmatched seekers and offers that may still match.

    An unmatched row is dropped if its region covered its entire search range. Oversized regions are split by
    hash into parts, in which rows can be matched but unmatched rows are never dropped.
    """
    rows = to_region_members(seekers, offers)
    matches = []
    max_duration = rows.agg(F.max(col("until_s") - col("from_s"))).first()[0] or 0
    axes = [
        ((col("from_s") + col("until_s")) / 2, max(max_duration, slot_secs) / 2),
        *(
            (metres, radius + DISTANCE_TOLERANCE)
            for metres in (metres_east("lon"), metres_north("lat"))
        ),
    ]
    match_block = partial(
        _match_in_block,
        columns=rows.columns,
        radius=radius,
        slot_secs=slot_secs,
        longest=max_duration,
    )
    schema = (
        f"{rows.schema.toNullable().toDDL()}, partner {dict(rows.dtypes)['member']}"
    )
    for grid in range(_GRIDS):
        lower_region, own_region, upper_region = (
            array(
                *(
                    floor(
                        (coord / axis_radius + offset) / _REGION_REACHES + grid / _GRIDS
                    )
                    for coord, axis_radius in axes
                )
            )
            for offset in (-1 - DISTANCE_TOLERANCE, 0, 1 + DISTANCE_TOLERANCE)
        )
        rows = rows.withColumn("region", xxhash64(own_region))
        salt = pmod(xxhash64("member", "is_seeker", lit(grid)), col("parts"))
        salted_cols = {
            "region": xxhash64("region", salt),
            "sees_all": col("parts").isNull() & (lower_region == upper_region),
        }
        rows = (
            rows.join(find_oversized_regions(rows), "region", "left")
            .withColumns(salted_cols)
            .drop("parts")
        )
        rows = materialize(map_regions(rows, match_block, schema))
        matches.append(
            rows.where("partner IS NOT NULL").selectExpr(
                "member AS seeker", "partner AS offer"
            )
        )
        rows = rows.where("partner IS NULL").drop("partner")
    seekers = rows.where("is_seeker").selectExpr(
        "member AS seeker",
        "owner AS seeker_owner",
        "from_s AS at_s",
        "lon AS seeker_lon",
        "lat AS seeker_lat",
    )
    offers = rows.where("is_offer").selectExpr(
        "member AS offer", "owner", "from_s", "until_s", "lon", "lat"
    )
    return matches, seekers, offers


def _match_in_block(
    block: pa.Table,
    seekers: Members,
    offers: Members,
    columns: list[str],
    radius: float,
    slot_secs: int,
    longest: int,
) -> pa.Table:
    """Find a maximal matching per region. Return matched seeker IDs with their `partner`, and rows that may still match.

    In each pass, every unmatched seeker tries its next available nearby offers, and eligible pairs are matched.
    A periodic exact search prunes seekers with no eligible offer left, so they do not scan every candidate.
    """
    offers, seeker_idx, start, end = _find_candidate_offer_ranges(
        seekers, offers, radius, longest
    )
    partner = np.full(len(seekers), -1)
    radii = np.full(len(seekers), radius)
    is_active = np.ones(len(seekers), bool)
    is_available = np.ones(len(offers), bool)
    seeker_hash, offer_hash = (
        pd.util.hash_array(members.member) | 1 for members in (seekers, offers)
    )
    region_budget = _TRIES_PER_SEEKER * np.bincount(seekers.region)
    for iteration in itertools.count(1):
        available_idx = np.flatnonzero(is_available)
        available_cumsum = np.append(0, np.cumsum(is_available))
        if iteration % _PASSES_PER_SEARCH == 0:
            active_idx = np.unique(seeker_idx[is_active[seeker_idx]])
            matchable_idx, *_ = find_nearest_in_block(
                seekers[active_idx], offers[available_idx], radius, slot_secs
            )
            is_active[np.delete(active_idx, matchable_idx)] = False
        has_candidates = is_active[seeker_idx] & (
            available_cumsum[start] < available_cumsum[end]
        )
        if not has_candidates.any():
            break
        seeker_idx = seeker_idx[has_candidates]
        batch_start = available_cumsum[start[has_candidates]]
        end = end[has_candidates]
        region = seekers.region[seeker_idx]
        batch_size = (region_budget[region] // np.bincount(region)[region]).clip(
            1, iteration**2
        )
        batch_end = np.minimum(batch_start + batch_size, available_cumsum[end])
        range_idx, positions = expand_ranges(batch_start, batch_end)
        start = available_idx[batch_end - 1] + 1
        pair_seekers, pair_offers, _ = filter_eligible_in_block(
            seekers, offers, seeker_idx[range_idx], available_idx[positions], radii
        )
        pairs = np.lexsort(
            (
                pair_offers,
                pair_seekers,
                seeker_hash[pair_seekers] * offer_hash[pair_offers],
            )
        )
        while len(pairs):
            proposals = np.sort(np.unique(pair_seekers[pairs], return_index=True)[1])
            accepted = pairs[
                proposals[
                    np.unique(pair_offers[pairs[proposals]], return_index=True)[1]
                ]
            ]
            partner[pair_seekers[accepted]] = offers.row[pair_offers[accepted]]
            is_active[pair_seekers[accepted]] = is_available[pair_offers[accepted]] = (
                False
            )
            pairs = pairs[
                is_active[pair_seekers[pairs]] & is_available[pair_offers[pairs]]
            ]

    ids = block["member"]
    unmatched_rows = np.append(seekers.row[partner < 0], offers.row[is_available])
    matches = pa.table(
        {
            "member": ids.take(seekers.row[partner >= 0]),
            "partner": ids.take(partner[partner >= 0]),
        }
    )
    unresolved = block.select(columns).take(
        unmatched_rows[~block["sees_all"].to_numpy()[unmatched_rows]]
    )
    return pa.concat_tables([unresolved, matches], promote_options="default")


def _find_candidate_offer_ranges(
    seekers: Members, offers: Members, radius: float, longest: int
) -> tuple[Members, np.ndarray, np.ndarray, np.ndarray]:
    """Return offers sorted by tile and time, and each seeker's candidate ranges as seeker index, start and end arrays.

    Each range is split at a hash-based position, so that co-located seekers do not all try the same offer first.
    """

    def compute_tile_ids(
        members: Members, east_offset: float = 0, north_offset: float = 0
    ) -> np.ndarray:
        x, y = (
            np.floor(
                degrees.astype(float) * metres_per_degree / (2 * radius + 1) + offset
            ).astype(np.int64)
            % 2**20
            for degrees, metres_per_degree, offset in (
                (members.lon, METRES_PER_LON, east_offset),
                (members.lat, METRES_PER_LAT, north_offset),
            )
        )
        return members.region << 40 | x << 20 | y

    tiles, tile_idx = np.unique(compute_tile_ids(offers), return_inverse=True)
    times, time_idx = np.unique(offers.from_s, return_inverse=True)
    sort_keys = tile_idx * len(times) + time_idx
    order = np.argsort(sort_keys, kind="stable")
    probe_tiles = np.concatenate(
        [
            compute_tile_ids(seekers, *offsets)
            for offsets in itertools.product((-0.5, 0.5), repeat=2)
        ]
    )
    probe_idx = pd.Index(tiles).get_indexer(probe_tiles)
    seeker_idx, probe_idx = (
        np.tile(np.arange(len(seekers)), 4)[probe_idx >= 0],
        probe_idx[probe_idx >= 0],
    )
    start, end = (
        np.searchsorted(
            sort_keys[order],
            probe_idx * len(times)
            + np.searchsorted(times, seekers.from_s + secs)[seeker_idx],
        )
        for secs in (-longest, 1)
    )
    split = start + (pd.util.hash_array(seekers.member) >> 1).astype(np.int64)[
        seeker_idx
    ] % np.maximum(end - start, 1)
    return (
        offers[order],
        np.tile(seeker_idx, 2),
        np.append(split, start),
        np.append(end, split),
    )


def _assign_tiles(
    seekers: DataFrame, offers: DataFrame, radius: float, slot_secs: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each offer to its tile and each seeker to the four nearest tiles, which cover its search radius."""
    tile_size = 2 * radius + 1
    seekers = index_seekers(seekers, slot_secs)
    offers = index_offers(offers, slot_secs)
    for axis in "xy":
        lower_tile = floor(col(f"seeker_{axis}") / tile_size - 0.5)
        seekers = seekers.withColumn(
            f"tile_{axis}", explode(array(lower_tile, lower_tile + 1))
        )
        offers = offers.withColumn(f"tile_{axis}", floor(col(axis) / tile_size))
    return seekers, offers


def _build_candidate_pairs(
    seekers: DataFrame, offers: DataFrame, lane_width: int, attempt: int
) -> tuple[DataFrame, bool]:
    """Join seekers to offers by tile, salting hot tiles. Return the pairs and whether they are exhaustive."""

    def find_hot_tiles(rows: DataFrame, count_col: str) -> DataFrame:
        return (
            rows.groupBy(*TILE_KEY)
            .agg(count("*").alias(count_col))
            .where(col(count_col) > lane_width)
        )

    n_lanes = ceil(least("seekers", "offers") / lane_width).alias("lanes")
    hot_tiles = materialize(
        find_hot_tiles(seekers, "seekers")
        .join(find_hot_tiles(offers, "offers"), TILE_KEY)
        .select(*TILE_KEY, n_lanes)
    )
    if hot_tiles.isEmpty():
        return seekers.join(offers, TILE_KEY), True

    def add_salt(rows: DataFrame, id_col: str) -> DataFrame:
        salt = pmod(
            xxhash64(id_col, lit(id_col), lit(attempt)), coalesce("lanes", lit(1))
        )
        return (
            rows.join(hot_tiles, TILE_KEY, "left")
            .withColumn("lane", salt)
            .drop("lanes")
        )

    return (
        add_salt(seekers, "seeker").join(
            add_salt(offers, "offer"), [*TILE_KEY, "lane"]
        ),
        False,
    )
