"""Data drift detection between each daily load and the preceding week.

A meter update that reports kilometres instead of miles, or drops a field, passes row-level validation.
It does shift the distribution, which the population stability index (PSI) measures.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    sequence,
    when,
)

from curbflow.functions.numbers import is_finite
from curbflow.operators.loads import arrival_date
from curbflow.sources.tables import read_rides

MONITORED_FIELDS = [
    "trip_time_in_secs",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total",
]
BASELINE_DAYS = 7

# The conventional PSI threshold for a major shift, and the minimum sample size for both the load and its baseline.
DRIFT_PSI, LEAST_RIDES = 0.25, 200

# Positive values are binned by their base-2 exponent, clamped to plus or minus this limit.
_MAX_BIN_EXPONENT = 12
_NULL_BIN, _NOT_FINITE_BIN, _NEGATIVE_BIN, _ZERO_BIN = range(100, 104)


def compute_daily_psi(rides: DataFrame) -> DataFrame:
    """Compute `psi` per arrival date and field against the previous seven days, skipping empty baselines."""
    histograms = (
        rides.select(
            arrival_date().alias("day"),
            *(col(name).cast("double") for name in MONITORED_FIELDS)
        )
        .unpivot("day", MONITORED_FIELDS, "field", "value")
        .groupBy("day", "field", _bin(col("value")).alias("bin"))
        .count()
    )
    is_current_day = col("days_ago") == 0
    bin_counts = (
        histograms.withColumn("days_ago", explode(sequence(lit(0), lit(BASELINE_DAYS))))
        .groupBy(date_add("day", "days_ago").alias("load_date"), "field", "bin")
        .agg(
            F.sum(when(is_current_day, col("count")).otherwise(0)).alias("now"),
            F.sum(when(is_current_day, 0).otherwise(col("count"))).alias("before"),
        )
    )
    current_share = col("now_share")
    baseline_share = col("before_share")
    return (
        bin_counts.withColumns(
            {
                "now_share": _smoothed_share("now"),
                "before_share": _smoothed_share("before"),
            }
        )
        .groupBy("load_date", "field")
        .agg(
            F.sum("now").alias("rides"),
            F.sum("before").alias("baseline_rides"),
            F.sum(
                (current_share - baseline_share) * log(current_share / baseline_share)
            ).alias("psi"),
        )
        .filter("rides > 0 AND baseline_rides > 0")
        .withColumn(
            "has_drifted",
            (col("psi") > DRIFT_PSI)
            & (least("rides", "baseline_rides") >= LEAST_RIDES),
        )
    )


def _bin(value: Column) -> Column:
    # The epsilon keeps exact powers of two in the correct bin despite floating-point error in the logarithm.
    exponent = floor(log2(value) + 1e-12)
    return (
        when(value.isNull(), _NULL_BIN)
        .when(~is_finite(value), _NOT_FINITE_BIN)
        .when(value < 0, _NEGATIVE_BIN)
        .when(value == 0, _ZERO_BIN)
        .otherwise(
            greatest(least(exponent, lit(_MAX_BIN_EXPONENT)), lit(-_MAX_BIN_EXPONENT))
        )
    )


def _smoothed_share(count_col: str) -> Column:
    """Return each bin's proportion with additive smoothing (0.5), so a bin empty on one side keeps PSI finite."""
    smoothed = col(count_col) + 0.5
    return smoothed / F.sum(smoothed).over(Window.partitionBy("load_date", "field"))


def daily_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily loads whose duration, distance or amount distributions have drifted from the preceding week."""
    return compute_daily_psi(read_rides(spark, data_dir))
