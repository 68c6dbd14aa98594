"""Shared utilities for prediction jobs: time-based train/test splits, model persistence and metric reporting."""

import logging
import uuid
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbflow.functions.times import datetime_to_millis
from curbflow.sinks.tables import publish_table

TRAINING_CUTOFF = datetime(2024, 3, 4, tzinfo=UTC)

AnyModel = TypeVar("AnyModel", bound=Model)

log = logging.getLogger(__name__)


def split_by_time(rides: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rides by pickup time into a training set (before `cutoff`) and a test set (at or after it)."""
    is_before_cutoff = col("pickup_s") < datetime_to_millis(cutoff) // 1000
    return rides.filter(is_before_cutoff), rides.filter(~is_before_cutoff)


def sum_over_partition(value_column: str, *columns: str) -> Column:
    """Sum `value_column` over a window partitioned by `columns`. Use only on tables bounded by the grid size."""
    return F.sum(value_column).over(Window.partitionBy(*columns))


def save_and_reload(model: AnyModel, folder: str) -> AnyModel:
    """Save a model as a new version under `<folder>/model` and return the reloaded copy."""
    path = f"{folder}/model/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model.save(path)
    return type(model).load(path)


def report(metrics: DataFrame, folder: str) -> None:
    """Publish a single row of evaluation metrics to the `<folder>/report` table and log it."""
    log.info(
        "quality on held-out rides: %s",
        publish_table(metrics, f"{folder}/report").first().asDict(),
    )
