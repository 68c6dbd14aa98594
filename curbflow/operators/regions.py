"""Spatiotemporal partitioning for neighbour searches that shuffle rows once and never shuffle candidate pairs.

Regions are much larger than the search range, so few rows are replicated across region boundaries. Each task
processes whole regions in blocks of bounded size and returns only the per-row results.

Every row has a `member` id, an `owner`, and the flags `is_seeker` and `is_offer`, which may both be true.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from curbflow.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REGION_ROWS = 500_000

_BLOCK_ROWS = 50_000

# A region's side lengths are divided by each of these in turn while it remains oversized.
_DIVISORS = (1, 4)


class Axis(NamedTuple):
    """A partitioning dimension: a seeker's `position`, an offer's `low` to `high` range, and the region `side` length."""

    position: Column
    low: Column
    high: Column
    side: float


class Members:
    """A subset of a block's rows, stored as one array per column. `row` holds their indices in the block."""

    def __init__(self, **columns: np.ndarray):
        vars(self).update(columns)

    def __len__(self) -> int:
        return len(self.row)

    def __getitem__(self, rows: np.ndarray) -> "Members":
        return Members(**{name: values[rows] for name, values in vars(self).items()})


# Takes a block sorted by `member`, and its seekers and offers with `region` and `owner` dictionary-encoded from 0.
Search = Callable[[pa.Table, Members, Members], pa.Table]


def search_regions(
    rows: DataFrame,
    axes: Sequence[Axis],
    search: Search,
    schema: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame] = lambda results, _: results,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Run `search` by region, co-locating each seeker with each of its candidate offers exactly once.

    Oversized regions are subdivided. If a subregion is still oversized, its seekers and offers are salted into
    buckets and every pair of buckets is searched. Only then can a seeker have several partial results.
    `merge` receives those results and the corresponding seeker rows, and combines them.

    `outline` is an optional, cheaper DataFrame with only the flags and axis columns, counted instead of `rows`
    to detect oversized regions. It may overestimate their sizes, since it only affects load balancing.
    """
    rows = rows.withColumn("region", lit(0))
    results = []
    sizing_rows = rows if outline is None else outline.withColumn("region", lit(0))
    for divisor in _DIVISORS:
        rows = _filed(rows, axes, divisor)
        oversized = find_oversized_regions(_filed(sizing_rows, axes, divisor))
        results.append(
            map_regions(rows.join(oversized, "region", "left_anti"), search, schema)
        )
        if oversized.isEmpty():
            break
        rows = sizing_rows = materialize(rows.join(oversized, "region", "left_semi"))
    else:
        partial_results = map_regions(
            _split_into_parts(rows.join(oversized, "region")), search, schema
        )
        results.append(merge(partial_results, rows.filter("is_seeker")))
    return reduce(DataFrame.unionByName, results)


def find_oversized_regions(rows: DataFrame) -> DataFrame:
    """Return the regions too large for one task, with the number of `parts` to split each into."""
    sizes = rows.groupBy("region").agg(ceil(count("*") / REGION_ROWS).alias("parts"))
    # The result is usually empty, and Spark optimizes away joins with an empty local relation.
    return broadcast(
        rows.sparkSession.createDataFrame(sizes.filter("parts > 1").toArrow())
    )


def map_regions(rows: DataFrame, search: Search, schema: str) -> DataFrame:
    """Repartition the rows by `region` and apply `search` to blocks of whole regions."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            block = block.sort_by("member").combine_chunks()
            columns = {name: block[name].chunk(0) for name in block.column_names}
            columns |= {
                name: columns[name].dictionary_encode().indices.cast("int64")
                for name in ("region", "owner")
            }
            arrays = {
                name: values.to_numpy(zero_copy_only=False)
                for name, values in columns.items()
            }
            members = Members(row=np.arange(len(block)), **arrays)
            yield from search(
                block, members[members.is_seeker], members[members.is_offer]
            ).to_batches()

    return (
        rows.repartition("region")
        .sortWithinPartitions("region")
        .mapInArrow(search_partition, schema)
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(sizes))[range_idx]


def _filed(rows: DataFrame, axes: Sequence[Axis], divisor: int) -> DataFrame:
    """Assign each seeker to its subregion and replicate each offer to every subregion its range overlaps."""
    for *coords, side in axes:
        seeker_bin, first_bin, last_bin = (
            floor(coord / (side / divisor)) for coord in coords
        )
        bins = when(col("is_offer"), sequence(first_bin, last_bin)).otherwise(
            array(seeker_bin)
        )
        region_cols = {
            "region": xxhash64("region", "_step"),
            "is_seeker": col("is_seeker") & (col("_step") == seeker_bin),
        }
        rows = (
            rows.withColumn("_step", explode(bins))
            .withColumns(region_cols)
            .drop("_step")
        )
    return rows


def _split_into_parts(rows: DataFrame) -> DataFrame:
    """Salt the region key, creating one region per (seeker bucket, offer bucket) pair."""
    salt = pmod(xxhash64(*rows.columns), col("parts"))
    rows = rows.withColumn("_other", explode(sequence(lit(0), col("parts") - 1)))
    seeker_cols = {"region": xxhash64("region", salt, "_other"), "is_offer": lit(False)}
    offer_cols = {"region": xxhash64("region", "_other", salt), "is_seeker": lit(False)}
    seekers = rows.filter("is_seeker").withColumns(seeker_cols)
    offers = rows.filter("is_offer").withColumns(offer_cols)
    return seekers.union(offers).drop("parts", "_other")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup region-sorted batches into blocks without splitting any region."""
    buffer = []
    for batch in filter(len, batches):
        last_region = batch["region"][-1]
        if (
            sum(map(len, buffer)) >= _BLOCK_ROWS
            and last_region != buffer[-1]["region"][-1]
        ):
            split_idx = pc.index(batch["region"], last_region).as_py()
            yield pa.Table.from_batches([*buffer, batch[:split_idx]])
            buffer, batch = [], batch[split_idx:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
