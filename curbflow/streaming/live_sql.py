"""Streaming SQL queries over rides that emit a changelog of rows added to or retracted from their results."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from curbflow.catalog import run_sql
from curbflow.plans.rides import RIDES_PER_AREA_SQL
from curbflow.schemas import RIDE, RIDE_COLUMNS
from curbflow.scratch import cached, resolve_job_folder
from curbflow.sinks.console import Sink
from curbflow.sources.json_messages import decode_valid_json
from curbflow.sources.tables import stream_table
from curbflow.sources.topics import Start, Topic
from curbflow.streaming.intake import RideIngestion
from curbflow.streaming.job import TRIGGER_INTERVAL, StreamJob

SELECT_ALL = "SELECT * FROM TaxiRides"
COUNT_PER_TAXI = (
    "SELECT medallion, count(total) AS count_total FROM TaxiRides GROUP BY medallion"
)


class LiveSql(StreamJob):
    """Emits a changelog of a statement's result, flagged by `is_add`, to the `changes` table and any `sinks`.

    Statements without aggregation are append-only. Others run in complete mode, and each micro-batch's result is
    diffed against the previous one. This keeps HAVING, ORDER BY and LIMIT correct, at a per-batch cost proportional
    to the number of groups. The constructor takes the stream because the output schema depends on the statement.
    """

    def __init__(
        self,
        rides: DataFrame,
        statement: str,
        folder: str | None = None,
        sinks: Sequence[Sink] = (),
    ):
        super().__init__(rides.sparkSession, folder)
        self.answer = run_sql(rides, statement)
        self.sinks = sinks
        self.schema = self.answer.schema.toNullable().toDDL()
        self.changes = self.append_only_table(
            "changes", f"is_add boolean, {self.schema}"
        )
        self.current = self.table("current", self.schema)

    def transform(self) -> DataFrame:
        return self.answer

    def start(self, tick: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
        """Start the query, falling back to complete mode if Spark rejects append mode during analysis."""
        try:
            return super().start(tick=tick)
        except AnalysisException:
            if self.output_mode != "append":
                raise
            self.output_mode = "complete"
            return super().start(tick=tick)

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            # Evaluate the batch even on replay, since this updates the query's state store.
            batch.count()
            if self.output_mode == "append":
                self.emit(batch.withColumn("is_add", lit(True)), label)
            else:
                self.restate(batch, label)

    def restate(self, batch: DataFrame, label: str) -> None:
        self.emit(_compute_changelog(self.current.read(), batch), label)
        self.current.replace(batch, label)

    def emit(self, changes: DataFrame, label: str) -> None:
        """Append changes to the changelog and forward them to the sinks, retractions before additions."""
        self.changes.append(changes, label)
        for sink in self.sinks:
            if self.output_mode != "append":
                sink.append(
                    self.changes.read_written(label).filter("NOT is_add"),
                    f"{label}-retracted",
                )
            sink.append(self.changes.read_written(label).filter("is_add"), label)

    def result(self) -> DataFrame:
        return (
            self.current.read()
            if self.current.days()
            else self.changes.read().drop("is_add")
        )


class LiveCounts(LiveSql):
    """Maintains the count per taxi. Keys are never deleted, so only those in the micro-batch are diffed."""

    output_mode = "update"

    def __init__(
        self, rides: DataFrame, folder: str | None = None, sinks: Sequence[Sink] = ()
    ):
        super().__init__(rides, COUNT_PER_TAXI, folder, sinks)
        self.current = self.keyed_table("current", self.schema, ["medallion"])

    def restate(self, batch: DataFrame, label: str) -> None:
        self.emit(
            _compute_changelog(
                self.current.read(matching=batch.select("medallion")), batch
            ),
            label,
        )
        self.current.append(batch, label)


class LiveQueries:
    """Runs named SQL statements concurrently over a topic exposed as the 17-column view `TaxiRides`.

    One ingestion job decodes the topic into a ride table and quarantines malformed messages. Each statement streams
    from that table with its own checkpoint, so messages are parsed once regardless of the number of statements.
    """

    def __init__(
        self,
        source: Topic,
        statements: Mapping[str, str],
        folder: str | None = None,
        start: Start = "latest",
        sinks: Sequence[Sink] = (),
    ):
        folder = resolve_job_folder(source.spark, folder)
        self.source, self.position = source, start
        self.intake = RideIngestion(source.spark, f"{folder}/intake")
        rides = self.intake.rides.stream().select(*RIDE_COLUMNS)

        def create_job(statement: str, job_folder: str) -> LiveSql:
            if statement == COUNT_PER_TAXI:
                return LiveCounts(rides, job_folder, sinks)
            return LiveSql(rides, statement, job_folder, sinks)

        self.jobs = {
            name: create_job(statement, f"{folder}/statements/{name}")
            for name, statement in statements.items()
        }

    def start(self, tick: str | None = TRIGGER_INTERVAL) -> list[StreamingQuery]:
        """Start all jobs with trigger interval `tick`; with `tick=None`, process available input and stop."""
        queries = [
            self.intake.start(
                self.source.stream(self.position, self.intake.checkpoint), tick=tick
            )
        ]
        try:
            if tick is None:
                queries[0].awaitTermination()
            queries.extend(job.start(tick) for job in self.jobs.values())
        except BaseException:
            for query in queries:
                query.stop()
            raise
        return queries


def apply_changelog(changes: DataFrame) -> DataFrame:
    """Return the added rows that remain after applying the changelog's retractions."""
    return (
        changes.filter("is_add")
        .drop("is_add")
        .exceptAll(changes.filter("NOT is_add").drop("is_add"))
    )


def _compute_changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    retractions = before.exceptAll(after).withColumn("is_add", lit(False))
    return retractions.union(after.exceptAll(before).withColumn("is_add", lit(True)))


def sql_over_ride_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    statement: str = RIDES_PER_AREA_SQL,
) -> DataFrame:
    """Run a streaming SQL statement over the raw topic, exposed as `TaxiRides`. Defaults to rides per area."""
    return LiveSql(
        decode_valid_json(stream_table(spark, data_dir, "raw_messages"), RIDE),
        statement,
        folder,
    ).drain()
