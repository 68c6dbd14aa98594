"""Anomaly scoring for rides.

Each ride is described by signals that should vary little among similar rides, such as the ratio of
metered to straight-line distance. The model stores each signal's median and spread per peer group:
rides of similar length at a similar time of day. Both statistics are quantile-based, so they are
robust to outliers in the training data.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    rint,
    signum,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from curbflow.functions.columns import int_divide
from curbflow.functions.geo import in_bbox, distance_metres
from curbflow.functions.numbers import finite
from curbflow.functions.times import parse_epoch_seconds, hour_of_day
from curbflow.operators.rides import DROPOFF_POINT, PICKUP_POINT
from curbflow.scratch import resolve_job_folder
from curbflow.sinks.tables import publish_table
from curbflow.sources.tables import read_rides

METRES_PER_MILE = 1609.344

SIGNALS = ["detour", "speed", "meter_clock", "fare", "tip", "total"]

# Minimum score, in standard deviations, at which a ride is flagged as unusual.
ANOMALY_THRESHOLD = 6.0

# Smaller peer groups fall back to the global statistics. The spread has a floor of about 5%.
LEAST_PEERS, LEAST_SPREAD = 50, 0.05

# In a normal distribution, the 10th and 90th percentiles are this many standard deviations apart.
_NORMAL_INTERDECILE_RANGE = 2.563

# Histogram bin width. Signals are logarithms of FLOATs, so they lie within 200 of zero.
_BIN_WIDTH = 0.005

# Peer groups: 12 distance buckets by 8 time-of-day buckets, plus sentinels for rides missing either and for all rides.
_LENGTH_CLASSES = 12
_DAY_PARTS = 8
_UNPLACED = -1
_ALL_RIDES = -2


def with_signals(rides: DataFrame) -> DataFrame:
    """Return each ride's `msg_offset`, peer group (`peers`) and signals, which are null if they cannot be computed."""
    in_city = in_bbox(*PICKUP_POINT) & in_bbox(*DROPOFF_POINT)
    rides = rides.withColumns(
        {
            "straight_miles": when(
                in_city,
                distance_metres(*PICKUP_POINT, *DROPOFF_POINT) / METRES_PER_MILE,
            ),
            "pickup_s": parse_epoch_seconds("pickuptime"),
            "dropoff_s": parse_epoch_seconds("dropofftime"),
        }
    )
    straight_miles = col("straight_miles")
    elapsed_secs = col("dropoff_s") - col("pickup_s")
    miles, fare, tip, total = map(
        finite, ("trip_distance", "fare_amount", "tip_amount", "total")
    )
    extras = reduce(add, map(finite, ("surcharge", "mta_tax", "tolls_amount")))
    signals = {
        "detour": _log_ratio(10 * miles, 10 * straight_miles),
        "speed": _log_ratio(10 * miles, elapsed_secs / 60),
        "meter_clock": _log_ratio(col("trip_time_in_secs") / 300, elapsed_secs / 300),
        "fare": _log_ratio(fare, 3 + 2.5 * miles),
        "tip": _signed_log(tip / greatest(F.abs(fare), lit(5))),
        "total": _log_ratio(total / 5, (fare + tip + extras) / 5),
    }
    distance_bucket = least(floor(3 * log1p(straight_miles)), lit(_LENGTH_CLASSES - 1))
    peer_group = distance_bucket * _DAY_PARTS + int_divide(
        hour_of_day("pickup_s"), 24 // _DAY_PARTS
    )
    peer_group = coalesce(when(straight_miles.isNotNull(), peer_group), lit(_UNPLACED))
    return rides.select(
        "msg_offset",
        peer_group.alias("peers"),
        *(signals[name].alias(name) for name in SIGNALS),
    )


def _signed_log(value: Column) -> Column:
    """Apply a sign-preserving log transform. Spark's `asinh` alone is infinite for large negative values."""
    return signum(value) * asinh(F.abs(value))


def _log_ratio(numerator: Column, denominator: Column) -> Column:
    return _signed_log(numerator) - _signed_log(denominator)


def train(signals: DataFrame) -> DataFrame:
    """Return one row per peer group (at most 97) with the median (`usual`) and `spread` of every signal.

    Quantiles are estimated from histograms, whose size does not depend on the number of rides.
    """
    histograms = (
        signals.select("peers", posexplode(array(*SIGNALS)).alias("signal", "value"))
        .groupBy(
            "peers",
            "signal",
            rint(col("value") / _BIN_WIDTH).cast("int").alias("level"),
        )
        .count()
        .filter("level IS NOT NULL")
        .withColumn("peers", explode(array("peers", lit(_ALL_RIDES))))
    )
    peer_window = Window.partitionBy("signal", "peers")
    cdf = F.sum("count").over(peer_window.orderBy("level")) / F.sum("count").over(
        peer_window
    )
    p10, median, p90 = (
        F.min(when(col("reached") >= q, col("level") * _BIN_WIDTH))
        for q in (0.1, 0.5, 0.9)
    )
    spread = greatest((p90 - p10) / _NORMAL_INTERDECILE_RANGE, lit(LEAST_SPREAD))
    global_stats = F.max(when(col("peers") == _ALL_RIDES, col("own"))).over(
        Window.partitionBy("signal")
    )
    return (
        histograms.withColumn("reached", cdf)
        .groupBy("signal", "peers")
        .agg(
            F.sum("count").alias("rides"),
            struct(median.alias("usual"), spread.alias("spread")).alias("own"),
        )
        .withColumn(
            "norm",
            when(col("rides") >= LEAST_PEERS, col("own")).otherwise(global_stats),
        )
        .filter(col("peers") != _ALL_RIDES)
        .groupBy("peers")
        .agg(
            *(
                F.max(when(col("signal") == i, col("norm"))).alias(f"{s}_norm")
                for i, s in enumerate(SIGNALS)
            )
        )
    )


def score(signals: DataFrame, model: DataFrame) -> DataFrame:
    """Score batch or streaming signals by the Euclidean norm of their z-scores, and report the most extreme signal."""
    z_scores = {
        f"{name}_z": (col(name) - col(f"{name}_norm.usual"))
        / col(f"{name}_norm.spread")
        for name in SIGNALS
    }
    distance = sqrt(reduce(add, (zeroifnull(z) ** 2 for z in z_scores)))
    max_abs_z = greatest(*map(F.abs, z_scores))
    reason = coalesce(
        *(when(F.abs(z) == max_abs_z, name) for name, z in zip(SIGNALS, z_scores))
    )
    return (
        signals.join(broadcast(model), "peers", "left")
        .withColumns(z_scores)
        .withColumns(
            {
                "score": distance,
                "is_unusual": distance >= ANOMALY_THRESHOLD,
                "main_reason": reason,
            }
        )
        .select("msg_offset", "score", "is_unusual", "main_reason", *z_scores)
    )


def score_unusual_rides(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a baseline model and score every ride for detours, tampering and other anomalies."""
    signals = with_signals(read_rides(spark, data_dir))
    return score(
        signals,
        publish_table(train(signals), f"{resolve_job_folder(spark, folder)}/model"),
    )
