"""Find rides that could have shared a taxi.

When a crowd leaves a venue, almost every ride matches every other, so the pairs must never be enumerated.

* Most rides are shuffled once, by pick-up region. Within a region, each ride is matched by binary search
  over the sorted pick-up times of every nearby route.
* A route with too many rides per hour for that approach gets one timeline of departures on nearby routes,
  with an entry per second. Partner counts and closest partners are computed with window functions. Rides are
  first aggregated to one departure per route, second and driver.

A route has at most 625 nearby routes, so the work per ride is bounded in both cases.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import product
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    zeroifnull,
)

from curbflow.functions.columns import floor_to_multiple, int_divide, overlapping_slots
from curbflow.functions.geo import COLUMNS, ROWS, grid_column, grid_row
from curbflow.functions.times import HOUR
from curbflow.operators.joins import salted_join
from curbflow.operators.regions import Axis, Members, search_regions, expand_ranges
from curbflow.operators.rides import ROUTE, locate_rides, timed
from curbflow.operators.top import top_n_per_group
from curbflow.scratch import materialize
from curbflow.sources.tables import read_rides

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum pick-up time gap between partners, and maximum distance in grid columns and rows at each endpoint.
SHARE_SECS, SHARE_CELLS = 600, 2

# A timeline replicates every nearby departure, so it only pays off for routes above this many rides per hour.
BUSY_ROUTE_THRESHOLD = 10_000

# Comparing this many pairs costs about as much as shuffling one row.
_PAIRS_PER_ROW = 500

_TILE_CELLS = 8
_TILES_PER_AXIS = (ROWS + SHARE_CELLS) // _TILE_CELLS + 1

_REGION_SECS, _REGION_CELLS = 2 * HOUR, 32

# A route is packed as four digits in this base, which leaves a margin beyond the last row and column.
_PACKING_BASE = 512
_NEIGHBOUR_OFFSETS = range(-SHARE_CELLS, SHARE_CELLS + 1)

_TIMELINE_KEY = [*ROUTE, "hour_s"]
_DEPARTURE_KEY = [*ROUTE, "pickup_s", "licenseid"]


def find_sharing_partners(
    rides: DataFrame, few: int = BUSY_ROUTE_THRESHOLD
) -> DataFrame:
    """Return each ride's `partners` count, its `best_partner` (closest in time) and the `gap_secs` between them.

    Partners are rides by other drivers with nearby pick-up and drop-off cells and a similar pick-up time.
    Rides without a partner are omitted.
    """
    rides = timed(locate_rides(rides), "pickup").filter("licenseid IS NOT NULL")
    rides = materialize(
        rides.select(
            "msg_offset", *_DEPARTURE_KEY, monotonically_increasing_id().alias("ride")
        )
    )
    rides = rides.withColumn("hour_s", floor_to_multiple("pickup_s", HOUR))
    busy_routes = _find_busy_routes(rides, few)
    partners = _find_partners_on_sparse_routes(
        rides.join(busy_routes.withColumn("is_busy", lit(True)), _TIMELINE_KEY, "left")
    )
    if busy_routes.isEmpty():
        return partners
    departures = materialize(
        _filter_nearby_rides(busy_routes, rides)
        .groupBy(*_DEPARTURE_KEY, "hour_s")
        .agg(count("*").alias("rides"), F.min("msg_offset").alias("first_offset"))
    )
    matches = _find_partners_in_timelines(
        materialize(_build_timelines(busy_routes, departures))
    )
    key_counts = departures.withColumnRenamed("rides", "count")
    busy_partners = salted_join(
        rides.join(busy_routes, _TIMELINE_KEY, "left_semi"),
        matches,
        _DEPARTURE_KEY,
        sizes=key_counts,
    )
    return partners.union(
        busy_partners.select(
            "msg_offset", "partners", "best.first_offset", "best.gap_secs"
        )
    )


def _find_busy_routes(rides: DataFrame, few: int) -> DataFrame:
    """Return route-hours with more than `few` rides. Prefilter by pick-up cell, which has much lower cardinality."""
    for keys in (["pickup_cell", "hour_s"], _TIMELINE_KEY):
        hot_keys = materialize(
            rides.groupBy(*keys).count().filter(col("count") > few).drop("count")
        )
        rides = rides.join(hot_keys, keys, "left_semi")
    return hot_keys


def _filter_nearby_rides(homes: DataFrame, rides: DataFrame) -> DataFrame:
    """Keep rides whose endpoints are each near the corresponding endpoint of any route in `homes`, around its hour."""
    cell_offsets = lit(
        [
            row_offset * COLUMNS + col_offset
            for row_offset, col_offset in product(_NEIGHBOUR_OFFSETS, repeat=2)
        ]
    )
    hours = overlapping_slots(
        col("hour_s") - SHARE_SECS, col("hour_s") + HOUR - 1 + SHARE_SECS, HOUR
    )
    homes = homes.withColumn("hour_s", explode(hours)).withColumn(
        "step", explode(cell_offsets)
    )
    for cell in ROUTE:
        nearby_cells = materialize(
            homes.select((col(cell) + col("step")).alias(cell), "hour_s").distinct()
        )
        rides = rides.join(nearby_cells, nearby_cells.columns, "left_semi")
    return rides


def _join_nearby_departures(homes: DataFrame, departures: DataFrame) -> DataFrame:
    """Join each route-hour to departures on nearby routes in or around that hour, with columns prefixed `their_`.

    The join key is a bucket: an hour plus an eight-cell tile on each of the route's four axes. Buckets are
    salted by their number of pairwise comparisons, which the row count of either side does not reflect.
    """

    def route_coords(prefix: str) -> list[Column]:
        return [
            axis(prefix + cell) for cell in ROUTE for axis in (grid_column, grid_row)
        ]

    hours = overlapping_slots(
        col("their_pickup_s") - SHARE_SECS, col("their_pickup_s") + SHARE_SECS, HOUR
    )
    candidates = departures.toDF(
        *(f"their_{name}" for name in departures.columns)
    ).withColumn("bucket", explode(hours))
    homes = homes.withColumn("bucket", col("hour_s"))
    bucket_base = col("bucket") * _TILES_PER_AXIS
    distance_filters = []
    for home_coord, candidate_coord in zip(route_coords(""), route_coords("their_")):
        first, last = (
            bucket_base + int_divide(home_coord + offset, _TILE_CELLS)
            for offset in (-SHARE_CELLS, SHARE_CELLS)
        )
        homes = homes.withColumn("bucket", explode(sequence(first, last)))
        candidates = candidates.withColumn(
            "bucket", bucket_base + int_divide(candidate_coord, _TILE_CELLS)
        )
        distance_filters.append(F.abs(home_coord - candidate_coord) <= SHARE_CELLS)
    bucket_rows = homes.select("bucket", lit(1).alias("is_home")).union(
        candidates.select("bucket", lit(0))
    )
    cost = F.sum(1 - col("is_home")) * greatest(
        F.sum("is_home") / _PAIRS_PER_ROW, lit(1)
    )
    bucket_costs = bucket_rows.groupBy("bucket").agg(ceil(cost).alias("count"))
    return salted_join(candidates, homes, ["bucket"], bucket_costs).filter(
        reduce(and_, distance_filters)
    )


def _find_partners_on_sparse_routes(rides: DataFrame) -> DataFrame:
    """Find partners for rides on non-busy routes, using all rides as candidates."""

    def merge_results(partial_results: DataFrame, _: DataFrame) -> DataFrame:
        best = F.min(struct("gap_secs", "best_partner")).alias("best")
        totals = partial_results.groupBy("ride", "msg_offset").agg(
            F.sum("partners").alias("partners"), best
        )
        return totals.select("ride", "msg_offset", "partners", "best.*")

    role_exprs = ["is_busy IS NULL AS is_seeker", "true AS is_offer"]
    members = rides.selectExpr(
        "ride",
        "msg_offset AS member",
        "licenseid AS owner",
        *ROUTE,
        "pickup_s",
        *role_exprs,
    )
    axis_specs = [
        (col("pickup_s"), SHARE_SECS, _REGION_SECS),
        *(
            (axis("pickup_cell"), SHARE_CELLS, _REGION_CELLS)
            for axis in (grid_column, grid_row)
        ),
    ]
    axes = [
        Axis(coord, coord - radius, coord + radius, region_size)
        for coord, radius, region_size in axis_specs
    ]
    id_type = dict(members.dtypes)["member"]
    schema = f"ride bigint, msg_offset {id_type}, partners bigint, best_partner {id_type}, gap_secs bigint"
    return search_regions(
        members, axes, _find_partners_in_block, schema, merge_results
    ).drop("ride")


def _find_partners_in_block(
    block: pa.Table, homes: Members, others: Members
) -> pa.Table:
    """Match rides in `homes` to `others` on nearby routes within the sharing window, excluding the same driver."""
    routes, route_codes = np.unique(_pack_routes(others), return_inverse=True)
    times, time_codes = np.unique(others.pickup_s, return_inverse=True)
    time_lo, time_mid, time_hi = (
        np.searchsorted(times, homes.pickup_s + secs)
        for secs in (-SHARE_SECS, 0, SHARE_SECS + 1)
    )
    size = len(block)
    keys, driver_keys = route_codes * size + time_codes, np.sort(
        (route_codes * size + others.owner) * size + time_codes
    )

    # Sort in both time directions. The stable sort keeps the lowest offset first within each second.
    ascending, descending = (
        others[np.argsort(sign * keys, kind="stable")] for sign in (1, -1)
    )
    scans = [
        (candidates, _find_next_owner_change(candidates.owner))
        for candidates in (ascending, descending)
    ]
    keys = np.sort(keys)
    counts = np.zeros(len(homes), np.int64)
    best_scores = np.full(len(homes), (SHARE_SECS + 1) * size)
    for ride_idx, route_idx in _iter_nearby_routes(
        _pack_routes(homes), homes.pickup_s, routes
    ):
        lo, hi = (
            np.searchsorted(keys, route_idx * size + bound[ride_idx])
            for bound in (time_lo, time_hi)
        )
        in_window = np.flatnonzero(lo < hi)
        ride_idx, route_idx, lo, hi = (
            ride_idx[in_window],
            route_idx[in_window],
            lo[in_window],
            hi[in_window],
        )
        driver, mid = homes.owner[ride_idx], np.searchsorted(
            keys, route_idx * size + time_mid[ride_idx]
        )
        driver_bounds = [
            np.searchsorted(
                driver_keys, (route_idx * size + driver) * size + bound[ride_idx]
            )
            for bound in (time_lo, time_hi)
        ]
        counts[ride_idx] += hi - lo - (driver_bounds[1] - driver_bounds[0])
        scan_ranges = [(mid, hi), (len(keys) - mid, len(keys) - lo)]
        for (candidates, next_driver_idx), (start, stop) in zip(scans, scan_ranges):
            same_driver = candidates.owner.take(start, mode="clip") == driver
            closest = np.where(
                same_driver, next_driver_idx.take(start, mode="clip"), start
            )
            matched = ride_idx[closest < stop]
            closest = closest[closest < stop]
            gap = np.abs(candidates.pickup_s[closest] - homes.pickup_s[matched])
            best_scores[matched] = np.minimum(
                best_scores[matched], gap * size + candidates.row[closest]
            )
    homes, (gap, partner_row) = homes[counts > 0], np.divmod(
        best_scores[counts > 0], size
    )
    arrays = [
        homes.ride,
        block["member"].take(homes.row),
        counts[counts > 0],
        block["member"].take(partner_row),
        gap,
    ]
    return pa.table(
        arrays, ["ride", "msg_offset", "partners", "best_partner", "gap_secs"]
    )


def _pack_routes(rides: Members) -> np.ndarray:
    digits = [
        *np.divmod(rides.pickup_cell, COLUMNS),
        *np.divmod(rides.dropoff_cell, COLUMNS),
    ]
    return reduce(lambda acc, digit: acc * _PACKING_BASE + digit, digits, rides.region)


def _iter_nearby_routes(
    ride_routes: np.ndarray, pickup_s: np.ndarray, routes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays pairing rides with nearby entries in the sorted `routes`, with no ride repeated in a batch."""
    order = np.lexsort((pickup_s, ride_routes))
    unique_routes, starts, counts = np.unique(
        ride_routes[order], return_index=True, return_counts=True
    )
    routes = np.append(routes, np.iinfo(np.int64).max)
    for offsets in product(_NEIGHBOUR_OFFSETS, repeat=3):
        centres = unique_routes + reduce(
            lambda acc, offset: (acc + offset) * _PACKING_BASE, offsets, 0
        )
        group_idx = np.arange(len(unique_routes))
        route_idx = np.searchsorted(routes, centres - SHARE_CELLS)
        while (is_near := routes[route_idx] <= centres[group_idx] + SHARE_CELLS).any():
            group_idx = group_idx[is_near]
            route_idx = route_idx[is_near]
            pair_idx, positions = expand_ranges(
                starts[group_idx], starts[group_idx] + counts[group_idx]
            )
            yield order[positions], route_idx[pair_idx]
            route_idx += 1


def _find_next_owner_change(owners: np.ndarray) -> np.ndarray:
    """For each index, return the next index with a different owner, or the array length if there is none."""
    run_ends = np.flatnonzero(np.diff(owners, append=-1)) + 1
    return np.repeat(run_ends, np.diff(run_ends, prepend=0))


def _build_timelines(homes: DataFrame, departures: DataFrame) -> DataFrame:
    """Aggregate the departures near each route-hour by second and driver."""
    is_home = reduce(
        and_, (col(name) == col(f"their_{name}") for name in _TIMELINE_KEY)
    )
    return (
        _join_nearby_departures(homes, departures)
        .groupBy(
            *_TIMELINE_KEY,
            col("their_pickup_s").alias("pickup_s"),
            col("their_licenseid").alias("licenseid"),
        )
        .agg(
            F.sum("their_rides").alias("rides"),
            F.min("their_first_offset").alias("first_offset"),
            bool_or(is_home).alias("is_home"),
        )
    )


def _find_partners_in_timelines(timelines: DataFrame) -> DataFrame:
    """Find each departure's partner count and closest partner in the sharing window, excluding the same driver."""
    driver_counts = _with_rolling_ride_count(
        timelines, "own_rides", "licenseid"
    ).filter("is_home")
    same_second_ride = when(
        col("first_driver") != col("licenseid"), col("first_ride")
    ).otherwise(col("runner_up"))
    best = least(_partner_struct(col("pickup_s"), same_second_ride), "before", "after")
    # Materialize first: AQE can only split a skewed second when both join inputs are plain shuffles.
    return (
        driver_counts.join(
            materialize(_aggregate_per_second(timelines)), [*_TIMELINE_KEY, "pickup_s"]
        )
        .select(
            *_DEPARTURE_KEY,
            (col("all_rides") - col("own_rides")).alias("partners"),
            best.alias("best"),
        )
        .filter("partners > 0")
    )


def _with_rolling_ride_count(
    timelines: DataFrame, output_col: str, *keys: str
) -> DataFrame:
    """Add the ride count within the sharing window, computed in linear time as the difference of two running sums."""
    window = Window.partitionBy(*_TIMELINE_KEY, *keys).orderBy("pickup_s")

    def count_rides_until(offset_secs: int) -> Column:
        return zeroifnull(
            F.sum("rides").over(
                window.rangeBetween(Window.unboundedPreceding, offset_secs)
            )
        )

    return timelines.withColumn(
        output_col, count_rides_until(SHARE_SECS) - count_rides_until(-SHARE_SECS - 1)
    )


def _aggregate_per_second(timelines: DataFrame) -> DataFrame:
    """Aggregate each timeline to one row per second.

    Each row has the rolling count `all_rides`, the second's `first_ride` and `first_driver`, the `runner_up` by
    another driver, and the closest rides `before` and `after` that second that are not by the first driver.
    """
    group_keys = [*_TIMELINE_KEY, "pickup_s"]
    totals = timelines.groupBy(*group_keys).agg(F.sum("rides").alias("rides"))
    top_two = top_n_per_group(
        timelines.drop("rides", "is_home"), group_keys, ["first_offset"], 2
    )
    per_second = (
        totals.unionByName(top_two, allowMissingColumns=True)
        .repartition(*_TIMELINE_KEY)
        .groupBy(*group_keys)
        .agg(
            F.max("rides").alias("rides"),
            F.min("first_offset").alias("first_ride"),
            min_by("licenseid", "first_offset").alias("first_driver"),
            F.max(when(col("place") == 2, col("first_offset"))).alias("runner_up"),
        )
    )
    per_second = _with_closest_other_driver(
        _with_rolling_ride_count(per_second, "all_rides"), "before", asc("pickup_s")
    )
    return _with_closest_other_driver(per_second, "after", desc("pickup_s")).drop(
        "rides"
    )


def _with_closest_other_driver(
    per_second: DataFrame, output_col: str, order: Column
) -> DataFrame:
    """Add the previous row's first ride as a partner, or its runner-up if both rows have the same first driver.

    If there is no runner-up, that row holds only this driver's rides, so its result is forward-filled.
    """
    window = Window.partitionBy(*_TIMELINE_KEY).orderBy(order)
    prev = {
        name: lag(name).over(window)
        for name in ("pickup_s", "first_driver", "first_ride", "runner_up")
    }
    same_driver = prev["first_driver"] == col("first_driver")
    candidate_offset = when(same_driver, prev["runner_up"]).otherwise(
        prev["first_ride"]
    )
    candidate = when(
        candidate_offset.isNotNull(),
        struct(prev["pickup_s"].alias("at_s"), candidate_offset.alias("ride")),
    )
    return (
        per_second.withColumn(output_col, candidate)
        .withColumn(
            output_col,
            F.last(output_col, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            output_col,
            _partner_struct(col(f"{output_col}.at_s"), col(f"{output_col}.ride")),
        )
    )


def _partner_struct(partner_pickup_s: Column, offset: Column) -> Column:
    """Build a struct that sorts partners by time gap, then offset. Null if `offset` is null."""
    gap = F.abs(partner_pickup_s - col("pickup_s"))
    return when(
        offset.isNotNull(), struct(gap.alias("gap_secs"), offset.alias("first_offset"))
    )


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides close enough in pick-up time, origin and destination to have shared a taxi."""
    return find_sharing_partners(read_rides(spark, data_dir))
