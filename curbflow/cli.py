"""Command-line interface for listing jobs, running a job and starting streaming services."""

import argparse
import hashlib
import inspect
import logging
import re
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbflow.jobs import GROUPS, JOBS
from curbflow.session import build_session
from curbflow.sinks.console import ConsoleSink
from curbflow.sinks.records import JsonSink
from curbflow.sinks.tables import publish_table
from curbflow.sources.csv_lines import read_lines
from curbflow.sources.topics import open_topic
from curbflow.streaming.avro_bridge import AvroBridge
from curbflow.streaming.csv_flow import CsvPublisher
from curbflow.streaming.enrichment import EchoAndEnrich
from curbflow.streaming.first_copies import EnrichedConsumer
from curbflow.streaming.job import TRIGGER_INTERVAL, await_all
from curbflow.streaming.live_sql import COUNT_PER_TAXI, SELECT_ALL, LiveQueries

_LOG_HELP = "kafka://host:port/name, or a folder"
_TOPIC_HELP = f"{_LOG_HELP}, or jsonl:FOLDER for plain JSON-lines files"

_NAMED_QUERIES = {"all": SELECT_ALL, "count": COUNT_PER_TAXI}

# Options of the `run` command, forwarded to the jobs that accept them.
_JOB_OPTIONS = {
    "folder": {
        "help": "where the job keeps its tables and progress; without it they last for this run only"
    },
    "statement": {"help": "SQL on the table TaxiRides"},
    "moment": {
        "type": datetime.fromisoformat,
        "help": "the processing time of a backfill, in UTC; by default now",
    },
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the arrival dates to backfill",
    },
    "loads": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the arrival dates to load",
    },
    "trained_until": {
        "type": datetime.fromisoformat,
        "help": "models learn from rides before this UTC time",
    },
    "allowed_delay": {
        "help": "how long a window waits for late rides, such as '5 minutes'"
    },
    "longest_wait_secs": {
        "type": int,
        "help": "a driver without a fare for longer has stopped looking",
    },
    "longest_ride_secs": {
        "type": int,
        "help": "longer rides are left out of a driver's hours, and counted",
    },
    "strict": {
        "action": "store_const",
        "const": True,
        "help": "fail on bad input instead of quarantining it",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbflow", description="Enrich and analyse taxi rides with Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe all jobs")

    run = commands.add_parser("run", help="run one job over its whole input")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("input", help="the folder of tables, or of CSV files")
    run.add_argument(
        "--output",
        help="store the result as a table here instead of showing its first rows",
    )
    for name, settings in _JOB_OPTIONS.items():
        run.add_argument(f"--{name.replace('_', '-')}", **settings)

    publish = commands.add_parser(
        "publish", help="publish arriving CSV files to the raw topic"
    )
    publish.add_argument("csv_folder")
    publish.add_argument("raw_topic", help=_TOPIC_HELP)

    enrich = commands.add_parser(
        "enrich", help="echo the raw topic, and enrich its new messages"
    )
    enrich.add_argument("raw_topic", help=_TOPIC_HELP)
    enrich.add_argument("enriched_topic", help=_TOPIC_HELP)
    enrich.add_argument(
        "--echo-topic", help="echo to this topic instead of the console"
    )
    enrich.add_argument(
        "--print-enriched", action="store_true", help="also print the enriched records"
    )
    enrich.add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="by default %(default)s",
    )

    consume = commands.add_parser(
        "consume", help="store the enriched topic as typed rows"
    )
    consume.add_argument("enriched_topic", type=_log_address, help=_LOG_HELP)

    bridge = commands.add_parser(
        "bridge", help="publish a topic of typed Avro rides to the raw topic"
    )
    bridge.add_argument("avro_topic", type=_log_address, help=_LOG_HELP)
    bridge.add_argument("raw_topic", help=_TOPIC_HELP)

    query = commands.add_parser(
        "query", help="run a statement live on the raw topic, with its retractions"
    )
    query.add_argument("raw_topic", help=_TOPIC_HELP)
    query.add_argument(
        "statement",
        help="'all', 'count' for the count per taxi, or SQL on the table TaxiRides",
    )
    query.add_argument(
        "--sink",
        help=f"publish the changes here instead of printing them: {_TOPIC_HELP}",
    )
    query.add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="by default %(default)s",
    )

    services = {
        publish: _publish,
        enrich: _enrich,
        consume: _consume,
        bridge: _bridge,
        query: _query,
    }
    for service, start in services.items():
        service.set_defaults(start_service=start)
        service.add_argument(
            "--folder",
            required=True,
            help="where progress and quarantined input are kept",
        )
        service.add_argument(
            "--drain", action="store_true", help="stop when no input is left"
        )
        service.add_argument(
            "--tick",
            default=TRIGGER_INTERVAL,
            help="the time between micro-batches; by default %(default)s",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(describe_jobs())
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("curbflow").setLevel(logging.INFO)
    try:
        if args.command == "run":
            options = _resolve_job_options(parser, args)
            _run_job(spark or build_session(args.master), args, options)
        else:
            trigger_interval = None if args.drain else args.tick
            await_all(
                args.start_service(
                    spark or build_session(args.master), args, trigger_interval
                )
            )
    except PySparkException as error:
        raise SystemExit(f"{parser.prog}: {_get_root_cause(error)}") from error


def _get_root_cause(error: PySparkException) -> str:
    """Extract the root cause: Spark prefixes each nested error with its `[CONDITION]`, and the original comes last."""
    causes = re.findall(
        r"\[[A-Z_.]{5,}\] [^\n]*?(?= SQLSTATE|$)", str(error), re.MULTILINE
    )
    return causes[-1] if causes else str(error)


def _resolve_job_options(
    parser: argparse.ArgumentParser, given: argparse.Namespace
) -> dict:
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(given, name)) is not None
    }
    job_params = inspect.signature(JOBS[given.job]).parameters
    if unknown := sorted(set(options) - set(job_params)):
        parser.error(f"{given.job} does not take: {', '.join(unknown)}")
    return (
        {"moment": datetime.now(UTC), **options} if "moment" in job_params else options
    )


def _log_address(address: str) -> str:
    if address.startswith("jsonl:"):
        raise argparse.ArgumentTypeError(
            "this command needs a log with offsets, which text files are not"
        )
    return address


def _run_job(spark: SparkSession, given: argparse.Namespace, options: dict) -> None:
    result = JOBS[given.job](spark, given.input, **options)
    if given.output:
        publish_table(result, given.output)
    else:
        result.show(truncate=False)


def describe_jobs() -> str:
    lines = []
    for group, jobs in GROUPS.items():
        lines += [
            group,
            *(
                f"  {job.__name__:30} {inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "\n".join(lines)


def _publish(
    spark: SparkSession, given: argparse.Namespace, tick: str | None
) -> list[StreamingQuery]:
    publisher = CsvPublisher(spark, given.folder, open_topic(spark, given.raw_topic))
    return [
        publisher.start(read_lines(spark, given.csv_folder, streaming=True), tick=tick)
    ]


def _enrich(
    spark: SparkSession, given: argparse.Namespace, tick: str | None
) -> list[StreamingQuery]:
    return EchoAndEnrich(
        open_topic(spark, given.raw_topic).create(),
        given.folder,
        echo_sinks=[
            (
                open_topic(spark, given.echo_topic).create()
                if given.echo_topic
                else ConsoleSink()
            )
        ],
        enriched_topic=open_topic(spark, given.enriched_topic),
        enriched_sinks=[ConsoleSink()] if given.print_enriched else [],
    ).start(tick, given.start)


def _consume(
    spark: SparkSession, given: argparse.Namespace, tick: str | None
) -> list[StreamingQuery]:
    messages = open_topic(spark, given.enriched_topic).create().stream()
    return [EnrichedConsumer(spark, given.folder).start(messages, tick=tick)]


def _bridge(
    spark: SparkSession, given: argparse.Namespace, tick: str | None
) -> list[StreamingQuery]:
    messages = open_topic(spark, given.avro_topic, "binary").create().stream()
    return [
        AvroBridge(spark, given.folder, open_topic(spark, given.raw_topic)).start(
            messages, tick=tick
        )
    ]


def _query(
    spark: SparkSession, given: argparse.Namespace, tick: str | None
) -> list[StreamingQuery]:
    """Start a streaming SQL query. Checkpoints are per statement, so the folder can be reused for a different one."""
    statement = _NAMED_QUERIES.get(given.statement, given.statement)
    query_name = hashlib.sha256(statement.encode()).hexdigest()[:12]
    sink = (
        JsonSink(open_topic(spark, given.sink).create())
        if given.sink
        else ConsoleSink()
    )
    source = open_topic(spark, given.raw_topic).create()
    return LiveQueries(
        source, {query_name: statement}, given.folder, given.start, [sink]
    ).start(tick)
