"""Predict whether a ride will be paid by card.

Tips and totals are excluded from the features: cash tips are not recorded, so they would leak the label.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    log,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from curbflow.functions.columns import int_divide
from curbflow.functions.geo import city_cell_id, zone_id
from curbflow.functions.text import normalize_payment_type
from curbflow.functions.times import traffic_hour
from curbflow.models.training import (
    TRAINING_CUTOFF,
    report,
    split_by_time,
    save_and_reload,
)
from curbflow.operators.rides import PICKUP_POINT, timed
from curbflow.scratch import truncate_lineage, resolve_job_folder
from curbflow.sinks.tables import publish_table
from curbflow.sources.tables import read_rides

# The model's only inputs. Each has low cardinality regardless of the raw field values.
_CATEGORICAL_COLUMNS = ["zone", "day_part"]
_FEATURE_COLUMNS = [*_CATEGORICAL_COLUMNS, "size", "size_known"]

_TYPICAL_FARE = 12
_SCORE_BINS = 10000


def label_rides(rides: DataFrame) -> DataFrame:
    """Return the card and cash rides with their `is_card` label and feature columns.

    `size` is the log of the fare relative to a typical fare, rounded to 0.2. Invalid fares are imputed from distance.
    """
    amount = col("fare_amount")
    miles = col("trip_distance")
    fare = when(amount.between(1, 500), amount).when(
        (miles > 0) & (miles <= 100), 3 + 2.5 * miles
    )
    return (
        timed(rides, "pickup")
        .withColumns(
            {
                "payment": normalize_payment_type("payment_type"),
                "cell": city_cell_id(*PICKUP_POINT),
                "fare": fare,
            }
        )
        .filter("payment != 'OTHER'")
        .select(
            "msg_offset",
            "pickup_s",
            (col("payment") == "CRD").alias("is_card"),
            zone_id("cell").alias("zone"),
            int_divide(traffic_hour("pickup_s"), 6).alias("day_part"),
            zeroifnull(rint(5 * log(col("fare") / _TYPICAL_FARE)) / 5).alias("size"),
            col("fare").isNotNull().cast("double").alias("size_known"),
        )
    )


def with_features(rides: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=4096,
        inputCols=_FEATURE_COLUMNS,
        categoricalCols=_CATEGORICAL_COLUMNS,
        outputCol="features",
    )
    return hasher.transform(rides)


def train(rides: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on counts per label and feature combination, so iterations never rescan the rides.

    One pseudo-observation per class keeps the fit well defined when a class is missing.
    """
    prior = rides.sparkSession.tvf.explode(lit([False, True])).toDF("is_card")
    counts = (
        rides.unionByName(prior, allowMissingColumns=True)
        .groupBy("is_card", *_FEATURE_COLUMNS)
        .count()
    )
    regression = LogisticRegression(
        weightCol="count", regParam=3e-4, standardization=False, maxIter=25, tol=1e-4
    )
    return regression.fit(
        truncate_lineage(
            with_features(counts).withColumn("label", col("is_card").cast("double"))
        )
    )


def score(rides: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Predict `card_probability` for a batch or streaming DataFrame of labelled rides."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(with_features(rides)).select(
        "msg_offset", "is_card", probability.alias("card_probability")
    )


def compute_ranking_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, the mean predicted probability and the share of card payments.

    Scores are binned to four decimal places, which limits the unpartitioned window to 10001 rows.
    """
    card_count = col("cards")
    cash_count = col("cash")
    score_bins = predictions.groupBy(
        floor(col("card_probability") * _SCORE_BINS).alias("level")
    ).agg(
        count_if("is_card").cast("double").alias("cards"),
        count_if(~col("is_card")).cast("double").alias("cash"),
        F.sum("card_probability").alias("expected"),
    )
    return score_bins.withColumn(
        "cash_beaten", F.sum(cash_count).over(Window.orderBy("level")) - cash_count / 2
    ).agg(
        try_divide(
            F.sum(card_count * col("cash_beaten")),
            F.sum(card_count) * F.sum(cash_count),
        ).alias("auc"),
        (F.sum("expected") / F.sum(card_count + cash_count)).alias("mean_probability"),
        (F.sum(card_count) / F.sum(card_count + cash_count)).alias("card_share"),
    )


def predict_card_payment(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    trained_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a card payment classifier on rides before `trained_until` and score the held-out rides."""
    folder = resolve_job_folder(spark, folder)
    train_rides, test_rides = split_by_time(
        label_rides(read_rides(spark, data_dir)), trained_until
    )
    predictions = publish_table(
        score(test_rides, save_and_reload(train(train_rides), folder)),
        f"{folder}/predictions",
    )
    report(compute_ranking_metrics(predictions), folder)
    return predictions
