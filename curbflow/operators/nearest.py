"""Exact spatiotemporal nearest-neighbour join that avoids enumerating all pairs.

Seekers (query points) and offers (candidates) are shuffled once, by region. Within a region, offers are indexed
by time slot and tile. Only sparse tiles are scanned in full. Dense tiles are searched as a quadtree with
branch-and-bound pruning: one eligible offer from the tile tightens the seeker's search radius, and the search
descends into the quadrants still within that radius. This keeps the work per seeker small at any offer density.

Seekers have `seeker`, `seeker_owner`, `at_s`, `seeker_lon` and `seeker_lat`. Offers have `offer`,
`owner`, `from_s`, `until_s` (inclusive), `lon` and `lat`.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct, when

from curbflow.functions.columns import floor_to_multiple, overlapping_slots
from curbflow.functions.geo import (
    METRES_PER_LAT,
    METRES_PER_LON,
    distance_metres,
    metres_east,
    metres_north,
)
from curbflow.operators.regions import Axis, Members, search_regions, expand_ranges
from curbflow.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPARSE_TILE_OFFERS = 16

# In metres. Prevents rounding errors from excluding a region exactly one search radius from an offer.
DISTANCE_TOLERANCE = 1e-6

_REGION_SLOTS, _REGION_RADII = 6, 8
_PAIRS_PER_BATCH = 2**20


def find_nearest_offers(
    seekers: DataFrame,
    offers: DataFrame,
    radius: float,
    slot_secs: int,
    leaf_size: int = SPARSE_TILE_OFFERS,
    keep_unserved: bool = False,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Find each seeker's nearest offer that has a different owner, is open at `at_s` and is within `radius`.

    `slot_secs` should approximate how long offers stay open. Returns `seeker`, `metres`, `offer` and `from_s` for
    matched seekers; ties go to the lowest offer id. With `keep_unserved`, every null-free row of `seekers` is
    returned with its `at_s`, and with null match columns if unmatched, which avoids a join back to `seekers`.
    An `outline` of both inputs (see `search_regions`) avoids scanning them to detect oversized regions.
    """

    def search_block(block: pa.Table, seekers: Members, offers: Members) -> pa.Table:
        seeker_idx, offer_idx, metres = find_nearest_in_block(
            seekers, offers, radius, slot_secs, leaf_size
        )
        seeker_ids, offer_ids = (
            block["member"].take(indices)
            for indices in (seekers.row, offers.row[offer_idx])
        )
        matches = pa.table(
            {"metres": metres, "offer": offer_ids, "from_s": offers.from_s[offer_idx]}
        )
        per_seeker = matches.take(
            pc.index_in(np.arange(len(seekers)), pa.array(seeker_idx))
        )
        return per_seeker.append_column("seeker", seeker_ids).append_column(
            "at_s", pa.array(seekers.from_s)
        )

    def merge_results(matches: DataFrame, seekers: DataFrame) -> DataFrame:
        """Merge partial results so that exactly one row per seeker has a non-null `at_s`."""
        seeker_times = seekers.selectExpr("member AS seeker", "from_s AS at_s")
        return (
            matches.filter("offer IS NOT NULL")
            .drop("at_s")
            .unionByName(seeker_times, allowMissingColumns=True)
        )

    members = to_region_members(seekers, materialize(offers))
    axes = [
        Axis(col("from_s"), col("from_s"), col("until_s"), _REGION_SLOTS * slot_secs)
    ]
    for metres in (metres_east("lon"), metres_north("lat")):
        axes.append(
            Axis(
                metres,
                metres - radius - DISTANCE_TOLERANCE,
                metres + radius + DISTANCE_TOLERANCE,
                _REGION_RADII * radius + 1,
            )
        )
    id_type = dict(members.dtypes)["member"]
    schema = (
        f"metres double, offer {id_type}, from_s bigint, seeker {id_type}, at_s bigint"
    )
    matches, is_matched = (
        search_regions(members, axes, search_block, schema, merge_results, outline),
        col("offer").isNotNull(),
    )
    nearest = F.min(when(is_matched, struct("metres", "offer", "from_s")))
    if keep_unserved:
        matches = matches.withColumn(
            "nearest", nearest.over(Window.partitionBy("seeker"))
        )
        return matches.filter("at_s IS NOT NULL").select("seeker", "at_s", "nearest.*")
    return (
        matches.filter(is_matched)
        .groupBy("seeker")
        .agg(nearest.alias("nearest"))
        .select("seeker", "nearest.*")
    )


def to_region_members(seekers: DataFrame, offers: DataFrame) -> DataFrame:
    """Union both inputs as region members, dropping rows with nulls or empty intervals. A seeker spans one second."""
    sides = (
        seekers.selectExpr(
            "seeker",
            "seeker_owner",
            "bigint(at_s)",
            "at_s",
            "seeker_lon",
            "seeker_lat",
            "true",
        ),
        offers.selectExpr(
            "offer", "owner", "from_s", "bigint(until_s)", "lon", "lat", "false"
        ),
    )
    seekers, offers = (
        side.toDF("member", "owner", "from_s", "until_s", "lon", "lat", "is_seeker")
        for side in sides
    )
    return (
        seekers.union(offers)
        .dropna()
        .filter("from_s <= until_s")
        .withColumn("is_offer", ~col("is_seeker"))
    )


def index_seekers(seekers: DataFrame, slot_secs: int) -> DataFrame:
    """Add each seeker's time `slot` and its position in metres."""
    position = {
        "seeker_x": metres_east("seeker_lon"),
        "seeker_y": metres_north("seeker_lat"),
    }
    return seekers.withColumns(
        {**position, "slot": floor_to_multiple("at_s", slot_secs)}
    )


def index_offers(offers: DataFrame, slot_secs: int) -> DataFrame:
    """Explode each offer into one row per time `slot` in which it is open, and add its position in metres."""
    position = {"x": metres_east("lon"), "y": metres_north("lat")}
    return offers.withColumns(
        {**position, "slot": explode(overlapping_slots("from_s", "until_s", slot_secs))}
    )


def filter_eligible_pairs(pairs: DataFrame, radius: float) -> DataFrame:
    """Keep pairs whose offer has a different owner, is open and is within `radius`; add the distance as `metres`."""
    return (
        pairs.filter("at_s BETWEEN from_s AND until_s")
        .withColumn("metres", distance_metres("seeker_lon", "seeker_lat", "lon", "lat"))
        .filter((col("metres") <= radius) & (col("owner") != col("seeker_owner")))
    )


def filter_eligible_in_block(
    seekers: Members,
    offers: Members,
    seeker_idx: np.ndarray,
    offer_idx: np.ndarray,
    radii: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply the `filter_eligible_pairs` conditions to index pairs, using a search radius per seeker."""
    at_s = seekers.from_s[seeker_idx]
    is_open = (offers.from_s[offer_idx] <= at_s) & (at_s <= offers.until_s[offer_idx])
    seeker_idx = seeker_idx[is_open]
    offer_idx = offer_idx[is_open]
    metres = _distance_metres(
        seekers.lon[seeker_idx],
        seekers.lat[seeker_idx],
        offers.lon[offer_idx],
        offers.lat[offer_idx],
    )
    eligible = np.flatnonzero(
        (metres <= radii[seeker_idx])
        & (seekers.owner[seeker_idx] != offers.owner[offer_idx])
    )
    return seeker_idx[eligible], offer_idx[eligible], metres[eligible]


def find_nearest_in_block(
    seekers: Members,
    offers: Members,
    radius: float,
    slot_secs: int,
    leaf_size: int = SPARSE_TILE_OFFERS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of matched seekers, the indices of their nearest same-region offers, and the distances."""
    radii = np.full(len(seekers), float(radius))
    best_offer = np.full(len(seekers), len(offers))

    def update_nearest(seeker_idx: np.ndarray, offer_idx: np.ndarray) -> None:
        seeker_idx, offer_idx, metres = filter_eligible_in_block(
            seekers, offers, seeker_idx, offer_idx, radii
        )
        best_offer[seeker_idx[metres < radii[seeker_idx]]] = len(offers)
        np.minimum.at(radii, seeker_idx, metres)
        np.minimum.at(
            best_offer,
            seeker_idx,
            np.where(metres == radii[seeker_idx], offer_idx, len(offers)),
        )

    stack = [_group_by_slot(seekers, offers, slot_secs)]
    while stack:
        seeker_idx, tile_idx, offer_idx, offsets = stack.pop()
        if (half := len(seeker_idx) // 2) * leaf_size > _PAIRS_PER_BATCH:
            stack += [
                (seeker_idx[part], tile_idx[part], offer_idx, offsets)
                for part in (slice(half), slice(half, None))
            ]
            continue
        is_leaf = np.diff(offsets)[tile_idx] <= max(leaf_size, 1)
        range_idx, positions = expand_ranges(
            offsets[tile_idx[is_leaf]], offsets[tile_idx[is_leaf] + 1]
        )
        update_nearest(seeker_idx[is_leaf][range_idx], offer_idx[positions])
        if is_leaf.all():
            continue
        seeker_idx, (dense_tiles, tile_idx) = seeker_idx[~is_leaf], np.unique(
            tile_idx[~is_leaf], return_inverse=True
        )
        tiles = _Tiles(
            offers, offer_idx, offsets[dense_tiles], offsets[dense_tiles + 1]
        )
        update_nearest(seeker_idx, lowest_offer := tiles.lowest[tile_idx])
        min_metres = tiles.least_metres(seekers, seeker_idx, tile_idx)
        can_improve = (min_metres < radii[seeker_idx]) | (
            (min_metres == radii[seeker_idx]) & (lowest_offer < best_offer[seeker_idx])
        )
        stack.append(
            tiles.quartered(
                seeker_idx[can_improve], tile_idx[can_improve], seekers, radii
            )
        )
    matched_idx = np.flatnonzero(best_offer < len(offers))
    return matched_idx, best_offer[matched_idx], radii[matched_idx]


def _distance_metres(
    lon_a: np.ndarray, lat_a: np.ndarray, lon_b: np.ndarray, lat_b: np.ndarray
) -> np.ndarray:
    east = np.subtract(lon_a, lon_b, dtype=float) * METRES_PER_LON
    north = np.subtract(lat_a, lat_b, dtype=float) * METRES_PER_LAT
    return np.sqrt(east * east + north * north)


def _group_by_slot(
    seekers: Members, offers: Members, slot_secs: int
) -> tuple[np.ndarray, ...]:
    """Build one root tile per region and time slot.

    Returns the seeker indices, each seeker's tile index, the offer indices sorted by tile and time,
    and the tile offsets into those offer indices.
    """
    time_order = np.argsort(offers.from_s)
    num_regions = max(side.region.max(initial=0) for side in (seekers, offers)) + 1
    positions, slots = expand_ranges(
        offers.from_s[time_order] // slot_secs,
        offers.until_s[time_order] // slot_secs + 1,
    )
    tile_keys, tile_idx = np.unique(
        seekers.from_s // slot_secs * num_regions + seekers.region, return_inverse=True
    )
    keys = slots * num_regions + offers.region[time_order[positions]]
    order = np.argsort(keys, kind="stable")
    order = order[np.isin(keys[order], tile_keys)]
    seeker_idx = np.argsort(tile_idx)
    return (
        seeker_idx,
        tile_idx[seeker_idx],
        time_order[positions[order]],
        np.append(np.searchsorted(keys[order], tile_keys), len(order)),
    )


class _Tiles:
    """Quadtree nodes over ranges of offers, each with its `lowest` offer index and position, time and owner bounds."""

    def __init__(
        self,
        offers: Members,
        offer_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        self._tile, positions = expand_ranges(starts, ends)
        self._offers = offers
        self._filed = offer_idx[positions]
        self._sizes = ends - starts
        self._starts = np.cumsum(self._sizes) - self._sizes
        self.lowest = np.minimum.reduceat(self._filed, self._starts)
        self._low, self._high = (
            {
                name: ufunc.reduceat(getattr(offers, name)[self._filed], self._starts)
                for name in names
            }
            for ufunc, names in (
                (np.minimum, ("lon", "lat", "owner", "from_s")),
                (np.maximum, ("lon", "lat", "owner", "until_s")),
            )
        )

    def least_metres(
        self, seekers: Members, seeker_idx: np.ndarray, tile_idx: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each seeker's distance to any open offer in the tile with a different owner."""
        low, high = (
            {name: values[tile_idx] for name, values in bounds.items()}
            for bounds in (self._low, self._high)
        )
        lon = seekers.lon[seeker_idx]
        lat = seekers.lat[seeker_idx]
        at_s = seekers.from_s[seeker_idx]
        metres = _distance_metres(
            lon,
            lat,
            lon.clip(low["lon"], high["lon"]),
            lat.clip(low["lat"], high["lat"]),
        )
        is_same_owner = (low["owner"] == high["owner"]) & (
            low["owner"] == seekers.owner[seeker_idx]
        )
        return np.where(
            is_same_owner | (at_s < low["from_s"]) | (at_s > high["until_s"]),
            np.inf,
            metres,
        )

    def quartered(
        self,
        seeker_idx: np.ndarray,
        tile_idx: np.ndarray,
        seekers: Members,
        radii: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Split the visited tiles into quadrants and keep those within each seeker's search radius.

        Returns the same layout as `_group_by_slot`. A tile whose offers share one location is split by time.
        """
        parent, quadrant, is_point = self._tile, 0, True
        for name in ("lon", "lat"):
            low = self._low[name][parent]
            extent = (self._high[name] - self._low[name])[parent]
            quadrant = 2 * quadrant + (
                getattr(self._offers, name)[self._filed] - low > extent / 2
            )
            is_point &= extent == 0
        keys = 4 * parent + np.where(
            is_point,
            4 * (np.arange(len(parent)) - self._starts[parent]) // self._sizes[parent],
            quadrant,
        )
        sizes = np.bincount(keys, minlength=4 * len(self._sizes))
        offer_idx = self._filed[np.argsort(keys, kind="stable")]
        offsets = np.append(0, np.cumsum(sizes[sizes > 0]))
        child_offsets = np.append(0, np.cumsum(sizes > 0))[::4]
        range_idx, tile_idx = expand_ranges(
            child_offsets[tile_idx], child_offsets[tile_idx + 1]
        )
        seeker_idx = seeker_idx[range_idx]
        children = _Tiles(self._offers, offer_idx, offsets[:-1], offsets[1:])
        in_radius = (
            children.least_metres(seekers, seeker_idx, tile_idx) <= radii[seeker_idx]
        )
        return seeker_idx[in_radius], tile_idx[in_radius], offer_idx, offsets
