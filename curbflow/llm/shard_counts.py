"""Aggregate per-hash counts across a host's shards and return the totals to each shard.

Each shard sends its hashes in ascending order, with one packet per bucket (hash range). Packets store the hashes
delta-encoded, and replies omit them and store only their totals, in the same order.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from curbflow.llm.batches import offsets, segment_ids

SHARD_KEYS = ["host", "shard", "piece"]
KEY_SCHEMA = "host string, shard bigint, piece bigint"
_REPLY_SCHEMA = f"{KEY_SCHEMA}, bucket bigint, counts binary"
PACKET_SCHEMA = f"{_REPLY_SCHEMA}, gaps binary"


def build_packets(
    hashes: np.ndarray, counts: np.ndarray, hash_bits: int, n_buckets: int
) -> pa.Table:
    """Build packets (`bucket`, `counts`, `gaps`) from distinct, ascending hashes that are `hash_bits` wide."""
    high_bits = hashes << (64 - hash_bits) >> 32
    buckets, starts = np.unique(high_bits * n_buckets >> 32, return_index=True)
    deltas = _pack_arrays(
        np.diff(chunk, prepend=np.uint64(0)) for chunk in np.split(hashes, starts)[1:]
    )
    return pa.table(
        {
            "bucket": buckets.astype(np.int64),
            "counts": _pack_arrays(np.split(counts, starts)[1:]),
            "gaps": deltas,
        }
    )


def aggregate_packets(packets: DataFrame) -> DataFrame:
    """Return one reply per packet. A hash's total is its maximum count over a shard's pieces, summed across shards."""
    return packets.groupBy("host", "bucket").applyInArrow(_build_replies, _REPLY_SCHEMA)


def decode_totals(replies: pa.Table) -> np.ndarray:
    """Decode one piece's replies into the host-level total for each hash it sent."""
    return np.concatenate(
        list(_unpack_arrays(replies.sort_by("bucket")["counts"]))
    ).astype(np.int64)


def _build_replies(bucket: pa.Table) -> pa.Table:
    bucket = bucket.sort_by("shard")
    counts = [chunk.astype(np.uint32) for chunk in _unpack_arrays(bucket["counts"])]
    counts, bounds = np.concatenate(counts), offsets(
        np.fromiter(map(len, counts), np.int64)
    )
    hashes = np.concatenate(
        [np.cumsum(deltas) for deltas in _unpack_arrays(bucket["gaps"])]
    )
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    shard_ids = bucket["shard"].to_numpy()[segment_ids(bounds)[order]]
    is_new_hash = np.append(True, hashes[1:] != hashes[:-1])
    group_starts = np.flatnonzero(
        is_new_hash | np.append(True, shard_ids[1:] != shard_ids[:-1])
    )
    totals = np.add.reduceat(
        np.maximum.reduceat(counts[order], group_starts),
        np.flatnonzero(is_new_hash[group_starts]),
    )
    counts[order] = totals[np.cumsum(is_new_hash) - 1]
    return bucket.select([*SHARD_KEYS, "bucket"]).append_column(
        "counts", _pack_arrays(np.split(counts, bounds[1:-1]))
    )


def _pack_arrays(arrays: Iterable[np.ndarray]) -> pa.BinaryArray:
    """Byte-shuffle and zstd-compress each array. Grouping the zero high bytes of small values improves compression."""
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_planes = (
        array.astype("<u8").view(np.uint8).reshape(-1, 8).T for array in arrays
    )
    return pa.array([compress(planes.tobytes()) for planes in byte_planes], pa.binary())


def _unpack_arrays(packed: pa.ChunkedArray) -> Iterable[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = (
        np.frombuffer(decompress(blob), np.uint8).reshape(8, -1)
        for blob in packed.to_pylist()
    )
    return (planes.T.copy().view("<u8").ravel() for planes in byte_planes)
