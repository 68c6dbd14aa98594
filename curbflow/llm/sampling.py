"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    xxhash64,
)

from curbflow.llm.corpus import text_of

MAX_LABELS = 1000

_HASH_RANGE = 2**40


def count_labels(df: DataFrame) -> dict:
    """Return the row count for each non-null `label`."""
    label_counts = (
        df.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")
    return dict(label_counts)


def draw(df: DataFrame, key_col: str, label_counts: dict, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct (`label`, `key_col`) pairs by key hash, roughly balanced across labels."""
    if not label_counts:
        return df.select("label", key_col).limit(0)
    fractions = map_from_arrays(
        lit(list(label_counts)),
        lit([max_rows / len(label_counts) / count for count in label_counts.values()]),
    )
    scaled_hash = (
        pmod(xxhash64(key_col), lit(_HASH_RANGE))
        / _HASH_RANGE
        / fractions[col("label")]
    )
    return (
        df.filter(scaled_hash < 1)
        .select("label", key_col)
        .distinct()
        .orderBy(scaled_hash, "label")
        .limit(max_rows)
    )


def sample_passages(df: DataFrame, max_chars: int) -> DataFrame:
    """Return `label` and `text`, cutting longer texts to `max_chars` characters from a hash-derived offset."""
    text = text_of()
    start = pmod(xxhash64(text), greatest(length(text) - max_chars + 1, lit(1)))
    return df.select(
        "label", substring(text, start.cast("int") + 1, max_chars).alias("text")
    )


def collect_texts(sample: DataFrame) -> dict[object, list[str]]:
    """Collect a sample's distinct texts to the driver, grouped by label and ordered by hash."""
    texts_by_label = defaultdict(list)
    for _, label, text in sorted(
        set(sample.select(xxhash64("text"), "label", "text").collect())
    ):
        texts_by_label[label].append(text)
    return texts_by_label
