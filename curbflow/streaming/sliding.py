"""Sliding-window reports that are recomputed incrementally when late rides arrive.

Rides can arrive days late and must still count, so windows can never be closed by a watermark, and Spark
cannot rank or join the output of such a streaming aggregation. These jobs persist their state in tables
instead: each micro-batch is pre-aggregated per pane (one slide interval) and partitioned by day. Only
windows containing a changed pane are then recomputed, from the summaries of the surrounding panes.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from curbflow.functions.columns import floor_to_multiple
from curbflow.functions.geo import cell_centre, city_cell_id
from curbflow.functions.numbers import finite
from curbflow.functions.times import DAY, HOUR, MINUTE, utc_date
from curbflow.operators.quantiles import percentile, rank_histogram
from curbflow.operators.ranges import Ranges
from curbflow.operators.rides import (
    DROPOFF_POINT,
    PICKUP_POINT,
    ROUTE,
    extract_city_events,
    locate_rides,
    timed,
)
from curbflow.operators.top import top_n_per_group
from curbflow.sources.tables import stream_table
from curbflow.streaming.job import StreamJob


class SlidingWindowReport(StreamJob):
    """Base class for reports on windows of `panes` panes, each `pane_secs` long. Both are keyed by `end_s`."""

    pane_secs: int
    panes: int
    summary_schema: str
    report_schema: str
    report_key: Sequence[str]

    # Summary columns that limit which report rows a ride can affect, e.g. the cell in a per-cell report.
    scope: Sequence[str] = ()

    # Summary columns merged with sum and max, respectively. The remaining columns form the grouping key.
    sums: Sequence[str] = ("rides",)
    maxima: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        pane_schema, window_schema = (
            f"end_s bigint, {fields}, day date"
            for fields in (self.summary_schema, self.report_schema)
        )
        self.summaries = self.table(
            "summaries",
            pane_schema,
            by_day="day",
            sort_by="end_s",
            merge=self._added_up,
        )
        self.windows = self.keyed_table(
            "windows", window_schema, ["end_s", *self.report_key], by_day="day"
        )

    @abstractmethod
    def summarise(self, batch: DataFrame) -> DataFrame:
        """Aggregate a micro-batch into summary rows per pane."""

    @abstractmethod
    def report(self, summaries: DataFrame) -> DataFrame:
        """Compute report rows per window from the summaries of any number of batches.

        Once a key has been reported, it must also appear in later recomputations of that window.
        """

    def pane_end(self, seconds_col: str) -> Column:
        return (floor_to_multiple(seconds_col, self.pane_secs) + self.pane_secs).alias(
            "end_s"
        )

    def in_each_window(self, panes: DataFrame, earlier: int = 0) -> DataFrame:
        """Explode each pane row into one row per window containing it, plus `earlier` preceding panes."""
        offsets = [step * self.pane_secs for step in range(-earlier, self.panes)]
        exploded = panes.withColumn("_shift", explode(lit(offsets)))
        return exploded.withColumn("end_s", col("end_s") + col("_shift")).drop("_shift")

    def write(self, batch: DataFrame, label: str) -> None:
        # Clamp the date: windows for a ride on 9999-12-31, a common "unknown" sentinel, extend past `date.max`.
        day = least(utc_date(col("end_s") - 1), lit(date.max))
        self.summaries.append(self.summarise(batch).withColumn("day", day), label)
        windows = (
            self._restated(label)
            if self.windows.notes()
            else self.report(self.summaries.read())
        )
        self.windows.append(windows.withColumn("day", day), label, has_begun=True)

    def _restated(self, label: str) -> DataFrame:
        """Recompute the report for only the windows affected by the given batch's summaries."""
        join_keys = ["end_s", *self.scope]
        changed_panes = self.summaries.read_written(label).select(*join_keys).distinct()
        affected_windows = self.in_each_window(changed_panes).distinct()
        required_panes = self.in_each_window(
            changed_panes, earlier=self.panes - 1
        ).distinct()
        time_ranges = Ranges.covering(
            changed_panes, "end_s", reach=(self.panes - 1) * self.pane_secs + 1
        )
        candidates = self.summaries.read(
            time_ranges.days(self.summaries.days())
        ).filter(time_ranges.overlap("end_s"))
        return self.report(
            candidates.join(required_panes, join_keys, "left_semi")
        ).join(affected_windows, join_keys, "left_semi")

    def _added_up(self, summaries: DataFrame) -> DataFrame:
        aggs = [
            *(F.sum(name).alias(name) for name in self.sums),
            *(F.max(name).alias(name) for name in self.maxima),
        ]
        return summaries.groupBy(summaries.drop(*self.sums, *self.maxima).columns).agg(
            *aggs
        )

    def result(self) -> DataFrame:
        return (
            self.windows.read()
            .select(timestamp_seconds("end_s").alias("window_end"), "*")
            .drop("end_s", "day")
        )


class PopularAreas(SlidingWindowReport):
    """Reports cells with at least three pick-ups or three drop-offs per 15-minute window, sliding by five minutes."""

    pane_secs, panes = 5 * MINUTE, 3
    summary_schema = report_schema = "cell int, ride_end string, rides bigint"
    report_key = scope = ("cell", "ride_end")
    least_rides = 3

    def transform(self, rides: DataFrame) -> DataFrame:
        return extract_city_events(rides).select(self.pane_end("at_s"), *self.scope)

    def summarise(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("end_s", *self.scope).agg(count("*").alias("rides"))

    def report(self, summaries: DataFrame) -> DataFrame:
        counts = (
            self.in_each_window(summaries)
            .groupBy("end_s", *self.scope)
            .agg(F.sum("rides").alias("rides"))
        )
        return counts.filter(col("rides") >= self.least_rides)

    def result(self) -> DataFrame:
        return super().result().withColumns(cell_centre("cell"))


class FrequentRoutes(SlidingWindowReport):
    """Reports the top ten routes by drop-off count per 30-minute window, sliding by ten minutes.

    Ties are broken by the most recent drop-off.
    """

    pane_secs, panes = 10 * MINUTE, 3
    summary_schema = "pickup_cell int, dropoff_cell int, rides bigint, latest_s bigint"
    report_schema = "place int, pickup_cell int, dropoff_cell int, rides bigint"
    report_key = ("place",)
    maxima = ("latest_s",)
    places = 10

    def transform(self, rides: DataFrame) -> DataFrame:
        return timed(locate_rides(rides), "dropoff").select(
            self.pane_end("dropoff_s"),
            *ROUTE,
            lit(1).alias("rides"),
            col("dropoff_s").alias("latest_s"),
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("end_s", *ROUTE).agg(
            F.sum("rides").alias("rides"), F.max("latest_s").alias("latest_s")
        )

    def report(self, summaries: DataFrame) -> DataFrame:
        order_by = [desc("rides"), desc("latest_s"), *ROUTE]
        return top_n_per_group(
            self.summarise(self.in_each_window(summaries)),
            ["end_s"],
            order_by,
            self.places,
        )


class ProfitableAreas(SlidingWindowReport):
    """Reports the median fare plus tip divided by the number of empty taxis, per cell and quarter hour.

    Rides are attributed to their drop-off quarter hour and their pick-up cell. A taxi counts as empty in
    the cell of its latest drop-off within the last 30 minutes.
    """

    pane_secs, panes = 15 * MINUTE, 2
    summary_schema = (
        "cell int, profit double, rides bigint,"
        " medallion string, latest struct<dropoff_s: bigint, msg_offset: bigint, cell: int>"
    )
    report_schema = "cell int, median_profit double, empty_taxis bigint"
    report_key = ("cell",)
    maxima = ("latest",)

    def transform(self, rides: DataFrame) -> DataFrame:
        profit = when(
            expr("fare_amount >= 0 AND tip_amount >= 0"),
            finite("fare_amount") + finite("tip_amount"),
        )
        return timed(rides, "dropoff").select(
            self.pane_end("dropoff_s"),
            city_cell_id(*PICKUP_POINT).alias("cell"),
            profit.alias("profit"),
            "medallion",
            struct(
                "dropoff_s", "msg_offset", city_cell_id(*DROPOFF_POINT).alias("cell")
            ).alias("latest"),
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Aggregate two grouping sets: `rides` per `cell` and `profit`, and the `latest` drop-off per taxi."""
        profit_keys = ["end_s", "cell", "profit"]
        taxi_keys = ["end_s", "medallion"]
        return (
            batch.groupingSets([profit_keys, taxi_keys], *profit_keys, "medallion")
            .agg(count("*").alias("rides"), F.max("latest").alias("latest"))
            .filter(
                "medallion IS NOT NULL OR (cell IS NOT NULL AND profit IS NOT NULL)"
            )
        )

    def report(self, summaries: DataFrame) -> DataFrame:
        area_keys = ["end_s", "cell"]
        profit_histogram = rank_histogram(
            summaries.filter("medallion IS NULL"), area_keys, "profit", "rides"
        )
        medians = profit_histogram.groupBy(*area_keys).agg(
            percentile("profit", 50).alias("median_profit")
        )
        empty_taxis = (
            self.in_each_window(summaries.filter("medallion IS NOT NULL"))
            .groupBy("end_s", "medallion")
            .agg(F.max("latest")["cell"].alias("cell"))
            .groupBy(*area_keys)
            .agg(count("*").alias("empty_taxis"))
        )
        return medians.join(empty_taxis, area_keys, "left")

    def result(self) -> DataFrame:
        areas = super().result().filter("empty_taxis > 0")
        return areas.withColumn(
            "profitability", col("median_profit") / col("empty_taxis")
        )


class DemandSurges(SlidingWindowReport):
    """Reports hours in which a cell has at least three pick-ups and over four times its prior 24-hour mean."""

    pane_secs, panes = HOUR, 25
    summary_schema = "cell int, pickups bigint"
    report_schema = "cell int, pickups bigint, prior_pickups bigint, is_surge boolean"
    report_key = scope = ("cell",)
    sums = ("pickups",)
    least_pickups, factor = 3, 4

    def transform(self, rides: DataFrame) -> DataFrame:
        pickups = timed(locate_rides(rides, "pickup"), "pickup")
        return pickups.select(
            self.pane_end("pickup_s"),
            col("pickup_cell").alias("cell"),
            lit(1).alias("pickups"),
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("end_s", "cell").agg(F.sum("pickups").alias("pickups"))

    def report(self, summaries: DataFrame) -> DataFrame:
        """Flag surges. Busy hours without a surge are stored too, so that late rides can retract an alert."""
        prior_24h_window = (
            Window.partitionBy("cell").orderBy("end_s").rangeBetween(-DAY, -HOUR)
        )
        return (
            self.summarise(summaries)
            .withColumn(
                "prior_pickups", zeroifnull(F.sum("pickups").over(prior_24h_window))
            )
            .filter(col("pickups") >= self.least_pickups)
            .withColumn(
                "is_surge", 24 * col("pickups") > self.factor * col("prior_pickups")
            )
        )

    def result(self) -> DataFrame:
        hour_start = timestamp_seconds(col("end_s") - HOUR).alias("hour_start")
        return (
            self.windows.read()
            .filter("is_surge")
            .select("cell", hour_start, "pickups", "prior_pickups")
        )


def popular_areas_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report the cells with many pick-ups or drop-offs in sliding 15-minute windows."""
    return PopularAreas(spark, folder).drain(
        stream_table(spark, data_dir, "taxi_rides")
    )


def frequent_routes_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track the ten most frequent routes of the last 30 minutes, every ten minutes."""
    return FrequentRoutes(spark, folder).drain(
        stream_table(spark, data_dir, "taxi_rides")
    )


def profitable_areas_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score areas every 15 minutes by median earnings per ride divided by the number of empty taxis."""
    return ProfitableAreas(spark, folder).drain(
        stream_table(spark, data_dir, "taxi_rides")
    )


def demand_surge_alerts_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Alert when an area's hourly pick-ups far exceed its prior 24-hour mean. Late rides can retract an alert."""
    return DemandSurges(spark, folder).drain(
        stream_table(spark, data_dir, "taxi_rides")
    )
