"""Near-duplicate detection with SimHash, using multi-index hashing to find similar fingerprints.

Two 64-bit fingerprints within Hamming distance d differ by at most d // 2 bits in at least one half. Each
fingerprint is indexed under both halves and probes the index with the Hamming ball around each half.
Candidates are then verified against the full distance (Norouzi, Punjani and Fleet, 2012).

Exact duplicates add no search cost, because only distinct fingerprints are searched. Oversized buckets
of near duplicates are recursively re-indexed on their remaining bits, so a probe is never compared with
more than `bucket_size` entries and no match is lost.
"""

from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    lit,
    posexplode,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from curbflow.functions.columns import ColumnOrName
from curbflow.llm.batches import flatten, map_texts, segment_ids
from curbflow.operators.components import connected_components, find_min_reachable_nodes
from curbflow.operators.joins import salted_join
from curbflow.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BUCKET_SIZE = 256

# Key width in bits at each index level. Only 8 bits remain after the last, so a bucket has at most 256 entries.
_HALF_WIDTHS = (32, 16, 8)

# Spark estimates join sizes from file sizes, where a fingerprint is eight bytes however many probes it explodes into.
# Without this hint, it would collect millions of rows on the driver for a broadcast join.
_SHUFFLE_JOIN_HINT = "merge"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (`doc_id`, `text`).

    `component_id` is the smallest id in the connected component, where edges link fingerprints within
    `max_distance` bits. It is null only if every id in the component is null. Null and blank texts have
    fingerprint zero and so form one group. Duplicate rows are preserved, texts are never truncated, tied
    bit votes resolve to 0, and empty input gives empty output. Other columns are ignored.
    """
    fingerprints = _fingerprint_docs(docs, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance)
    labels = representatives.select("fingerprint", "leader")
    labelled = salted_join(
        fingerprints,
        labels,
        ["fingerprint"],
        sizes=representatives,
        strategy=_SHUFFLE_JOIN_HINT,
    )
    return labelled.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `group_near_duplicates` group, preserving all columns.

    Rows are keyed by id and text, so duplicate rows are kept once, while unrelated texts with the
    same id or a null id are all kept.
    """
    representatives = _find_group_representatives(
        _fingerprint_docs(docs, shingle_words), max_distance
    ).filter("identity = leader")
    # Cast to the stored type, including field nullability, so that the window and the join share one shuffle.
    row_key = (
        _row_key().cast(representatives.schema["identity"].dataType).alias("identity")
    )
    return (
        docs.select(row_key, struct("*").alias("row"))
        .withColumn(
            "repeat",
            row_number().over(Window.partitionBy("identity").orderBy("identity")),
        )
        .filter("repeat = 1")
        .join(representatives, "identity", "left_semi")
        .select("row.*")
    )


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a BIGINT. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with A-Z lowercased. A text shorter than `shingle_words` is one shingle.
    """
    return map_texts(
        text,
        "bigint",
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
    )


def link_fingerprints(
    prints: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges give the same connected components as linking every pair within `max_distance`.
    """
    entries = probes = prints.select(
        "fingerprint", lit(0).alias("bucket"), col("fingerprint").alias("open_bits")
    )
    candidates = []
    for level, width in enumerate(_HALF_WIDTHS):
        entries = _split_into_sub_buckets(entries, width, radius=0)
        probes = _split_into_sub_buckets(
            probes, width, radius=max_distance // 2, downwards=level == 0
        )
        max_entries = bucket_size if width > _HALF_WIDTHS[-1] else float("inf")
        oversized_buckets = materialize(
            entries.groupBy("bucket").count().filter(col("count") > max_entries)
        )
        by_bucket = entries.join(oversized_buckets, "bucket", "left_anti").groupBy(
            "bucket"
        )
        candidates.append(
            probes.hint(_SHUFFLE_JOIN_HINT).join(
                by_bucket.agg(collect_list("fingerprint").alias("entries")), "bucket"
            )
        )
        if oversized_buckets.isEmpty():
            break
        entries, probes = (
            df.join(oversized_buckets, "bucket", "left_semi")
            for df in (entries, probes)
        )

    def is_near_duplicate(entry: Column) -> Column:
        return bit_count(entry.bitwiseXOR(col("fingerprint"))).between(1, max_distance)

    verified = reduce(DataFrame.union, candidates).select(
        "fingerprint", F.filter("entries", is_near_duplicate).alias("partners")
    )
    return verified.mapInArrow(
        lambda batches: map(_spanning_edges, batches), "a bigint, b bigint"
    )


def _row_key() -> Column:
    """Build a row key from the id and text hash that sorts by ascending id, nulls last."""
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(is_null_id, "doc_id", xxhash64("text").alias("text_hash")).alias(
        "identity"
    )


def _fingerprint_docs(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(_row_key(), fingerprint("text", shingle_words).alias("fingerprint"))
    )


def _find_group_representatives(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its row `count`, minimum `identity` and group minimum as `leader`."""
    distinct = prints.groupBy("fingerprint").agg(
        count("*").alias("count"), F.min("identity").alias("identity")
    )
    distinct = materialize(distinct)
    components = connected_components(link_fingerprints(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    members = distinct.join(components.hint(_SHUFFLE_JOIN_HINT), "fingerprint", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(
        F.min("identity").alias("leader")
    )
    return materialize(
        salted_join(
            members, representatives, ["component"], strategy=_SHUFFLE_JOIN_HINT
        ).drop("component")
    )


def _split_into_sub_buckets(
    df: DataFrame, width: int, radius: int, downwards: bool = False
) -> DataFrame:
    """Explode each row into the sub-buckets within Hamming distance `radius` of either half of `open_bits`.

    The other half becomes the new `open_bits`. `downwards` skips keys greater than the row's own half, which
    avoids finding pairs from both sides. It is only valid when every fingerprint is both an entry and a probe.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius + 1)
        for bits in combinations(range(width), n_flips)
    ]
    halves = array(
        col("open_bits").bitwiseAND(2**width - 1),
        shiftrightunsigned("open_bits", width),
    )
    exploded = df.select("*", posexplode(halves).alias("side", "half"))
    exploded = exploded.withColumn(
        "flips", explode(from_json(lit(str(flip_masks)), "array<bigint>"))
    )
    key = col("half").bitwiseXOR(col("flips"))
    if downwards:
        exploded = exploded.filter(key <= col("half"))
    bucket = xxhash64("bucket", "side", key)
    return exploded.select(
        "fingerprint",
        bucket.alias("bucket"),
        halves[1 - col("side")].alias("open_bits"),
    )


def _spanning_edges(verified: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce a batch of matched pairs to a spanning forest, with one edge from each non-root node to its root."""
    neighbours, bounds = flatten(verified["partners"])
    endpoints = np.concatenate(
        [verified["fingerprint"].to_numpy()[segment_ids(bounds)], neighbours.to_numpy()]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_min_reachable_nodes(*node_indices.reshape(2, -1), len(nodes))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _compute_fingerprints(texts: pa.StringArray, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(fingerprint_bits, texts.cast(pa.binary()).to_pylist()):
        # On bytes, lower() and split() only handle A-Z and ASCII whitespace.
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        np.greater(bit_counts, len(hashes) // 2, out=row_bits)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
