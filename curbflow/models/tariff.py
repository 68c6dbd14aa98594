"""Estimate the taxi tariff from observed fares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from curbflow.functions.times import MINUTE
from curbflow.sources.tables import read_rides

# Distance and duration are treated as collinear unless 1 - r^2 exceeds this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def select_plausible_rides(rides: DataFrame) -> DataFrame:
    """Return `miles`, `minutes` and `fare` for rides with a plausible distance, duration and fare."""
    return (
        rides.filter("trip_distance > 0 AND trip_distance <= 100")
        .filter("trip_time_in_secs BETWEEN 60 AND 10800")
        .filter("fare_amount > 0 AND fare_amount <= 500")
        .select(
            col("trip_distance").cast("double").alias("miles"),
            (col("trip_time_in_secs") / MINUTE).alias("minutes"),
            col("fare_amount").cast("double").alias("fare"),
        )
    )


def fit_least_squares_tariff(rides: DataFrame) -> DataFrame:
    """Return one row with `base_fare`, `per_mile`, `per_minute` and `rmse`, all null if there is no unique solution.

    Solves ordinary least squares in closed form, using means and covariances aggregated in a single pass.
    """
    var_miles = var_pop("miles")
    var_minutes = var_pop("minutes")
    cov_miles_minutes = covar_pop("miles", "minutes")
    cov_miles_fare = covar_pop("miles", "fare")
    cov_minutes_fare = covar_pop("minutes", "fare")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    determinant = when(
        determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes, determinant
    )
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / determinant
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / determinant
    return rides.agg(
        count("*").alias("rides"),
        (avg("fare") - per_mile * avg("miles") - per_minute * avg("minutes")).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        sqrt(
            F.abs(
                var_pop("fare")
                - per_mile * cov_miles_fare
                - per_minute * cov_minutes_fare
            )
        ).alias("rmse"),
    )


def fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, per-mile rate and per-minute rate from the rides."""
    return fit_least_squares_tariff(select_plausible_rides(read_rides(spark, data_dir)))
