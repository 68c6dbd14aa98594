"""Null-safe joins, and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from curbflow.scratch import truncate_lineage

ROWS_PER_SALT = 10_000

# Keys with less than 1 / MOST_SALTED_KEYS of the skewed rows are not salted. This bounds the hot-key broadcast.
MOST_SALTED_KEYS = 50_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `left.join(right, keys, how)` for inner and left joins, but with null-safe key equality."""
    right_aliases = {name: f"_their_{name}" for name in keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def semi_join_null_safe(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a null-safe match in `keys` on all of its columns."""
    return join_null_safe(rows, keys, keys.columns, "left_semi")


def anti_join_null_safe(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no null-safe match in `keys` on all of its columns."""
    return join_null_safe(rows, keys, keys.columns, "left_anti")


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return skewed keys with their `count`, materialized for reuse as `sizes` across joins of the same rows."""
    return _filter_skewed_keys(rows.groupBy(*keys).count(), keys)


def salted_join(
    skewed: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Inner join `skewed`, which has any number of distinct rows per key, with `few`, which has few rows per key.

    Rows with hot keys are salted by hash to spread them over several tasks, and the matching rows of `few`
    are replicated for each salt. Pass `sizes`, the keys with their `count`, if it is already computed.
    `strategy` is a join hint; without one, Spark chooses.
    """

    def apply_hint(rows: DataFrame) -> DataFrame:
        return rows.hint(strategy) if strategy else rows

    skewed_keys = (
        find_skewed_keys(skewed, keys)
        if sizes is None
        else _filter_skewed_keys(sizes, keys)
    )
    skewed_row_count = skewed_keys.agg(F.sum("count")).first()[0]
    if not skewed_row_count:
        return skewed.join(apply_hint(few), list(keys))
    hot_keys = skewed_keys.filter(col("count") >= skewed_row_count / MOST_SALTED_KEYS)
    hot_keys = hot_keys.select(
        *keys, ceil(col("count") / ROWS_PER_SALT).alias("_salts")
    )

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(broadcast(hot_keys), list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    n_salts = coalesce("_salts", lit(1))
    salted = add_salt(skewed, pmod(xxhash64(*skewed.columns), n_salts))
    replicated = add_salt(few, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(apply_hint(replicated), [*keys, "_salt"]).drop("_salt")


def _filter_skewed_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return truncate_lineage(
        sizes.filter(col("count") > ROWS_PER_SALT).select(*keys, "count")
    )
