"""Predict ride duration from features available at pickup time.

Log duration is modelled as a linear function of polynomial distance and position features and the
one-hot encoded traffic hour.
"""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    avg,
    col,
    concat,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
)

from curbflow.functions.geo import distance_metres, metres_east, metres_north
from curbflow.functions.times import TRAFFIC_HOURS, traffic_hour
from curbflow.models.training import (
    TRAINING_CUTOFF,
    report,
    split_by_time,
    save_and_reload,
)
from curbflow.operators.rides import DROPOFF_POINT, PICKUP_POINT, locate_rides, timed
from curbflow.scratch import cached, truncate_lineage, resolve_job_folder
from curbflow.sources.tables import read_rides, stream_table
from curbflow.streaming.job import AppendJob

SHORTEST_SECS, LONGEST_SECS = 60, 10800

# Rides with the same traffic hour and feature bins are aggregated into one weighted training example.
_FEATURE_BIN_WIDTHS = {"log_km": 0.1, "east_10km": 0.2, "north_10km": 0.2}


def prepare_rides(rides: DataFrame) -> DataFrame:
    """Filter to rides within the city with plausible `actual_secs` and add the feature columns."""
    features = {
        "log_km": log1p(distance_metres(*PICKUP_POINT, *DROPOFF_POINT) / 1000),
        "east_10km": (metres_east("pickuplon") + metres_east("dropofflon")) / 20000,
        "north_10km": (metres_north("pickuplat") + metres_north("dropofflat")) / 20000,
        "hour": traffic_hour("pickup_s"),
    }
    return (
        timed(locate_rides(rides))
        .withColumns({"actual_secs": col("dropoff_s") - col("pickup_s"), **features})
        .filter(col("actual_secs").between(SHORTEST_SECS, LONGEST_SECS))
    )


def with_features(rides: DataFrame) -> DataFrame:
    log_km, east, north = map(col, _FEATURE_BIN_WIDTHS)
    polynomial_terms = array(
        log_km, log_km**2, log_km**3, east, north, east**2, north**2, east * north
    )
    hour_one_hot = array_insert(
        array_repeat(lit(0.0), TRAFFIC_HOURS - 1), col("hour") + 1, 1.0
    )
    return rides.withColumn(
        "features", array_to_vector(concat(polynomial_terms, hour_one_hot))
    )


def train(rides: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression on rides pre-aggregated into bins, whose number is bounded by the city's extent."""
    bins = [
        floor(col(name) / width).alias(f"{name}_step")
        for name, width in _FEATURE_BIN_WIDTHS.items()
    ]
    examples = rides.groupBy("hour", *bins).agg(
        count("*").alias("rides"),
        avg(log("actual_secs")).alias("label"),
        *(avg(name).alias(name) for name in _FEATURE_BIN_WIDTHS),
    )
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="rides")
    return regression.fit(with_features(truncate_lineage(examples)))


class TripTimeScorer(AppendJob):
    """Streaming job that predicts the duration of rides picked up at or after the training cutoff."""

    schema = "msg_offset bigint, actual_secs bigint, predicted_secs double"

    def __init__(
        self,
        spark: SparkSession,
        model: LinearRegressionModel,
        trained_until: datetime,
        folder: str,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.trained_until = trained_until

    def transform(self, rides: DataFrame) -> DataFrame:
        _, test_rides = split_by_time(prepare_rides(rides), self.trained_until)
        clipped_log_secs = least(
            greatest("prediction", lit(math.log(SHORTEST_SECS))),
            lit(math.log(LONGEST_SECS)),
        )
        predictions = self.model.transform(with_features(test_rides))
        return predictions.select(
            "msg_offset", "actual_secs", exp(clipped_log_secs).alias("predicted_secs")
        )


def predict_trip_time(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    trained_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a duration model on rides before `trained_until` and score the held-out rides as a stream.

    The report compares the model's mean absolute error with a baseline that always predicts the training median.
    """
    folder = resolve_job_folder(spark, folder)
    train_rides, _ = split_by_time(
        prepare_rides(read_rides(spark, data_dir)), trained_until
    )
    with cached(
        train_rides.select("actual_secs", "hour", *_FEATURE_BIN_WIDTHS)
    ) as examples:
        # The exact median buffers one count per distinct duration, so it holds at most 10800 entries.
        median_secs = examples.agg(median("actual_secs")).first()[0]
        if median_secs is None:
            return spark.createDataFrame([], TripTimeScorer.schema)
        model = train(examples)
    scorer = TripTimeScorer(
        spark, save_and_reload(model, folder), trained_until, folder
    )
    predictions = scorer.drain(stream_table(spark, data_dir, "taxi_rides"))
    estimates = {"model_mae": col("predicted_secs"), "median_mae": median_secs}
    metrics = [
        avg(F.abs(col("actual_secs") - estimate)).alias(name)
        for name, estimate in estimates.items()
    ]
    report(predictions.agg(*metrics), folder)
    return predictions
