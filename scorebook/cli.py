"""Command-line interface: one subcommand per job, two for long-running streams and one for ad-hoc SQL."""

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorebook.jobs import discover_jobs
from scorebook.schemas import CLEAN_TABLES
from scorebook.session import build_session
from scorebook.sources.formats import FileFormat, find_format
from scorebook.sources.landing import POLLED, WATCHED, open_landing
from scorebook.sources.scratch import SHARED_FOLDER, scratch_scope
from scorebook.sources.warehouse import create_warehouse, open_warehouse
from scorebook.streaming import arrivals, consumers, ingest, live, scores
from scorebook.streaming.running import await_all

# Maps each table that supports streaming updates to the function that starts its query.
STREAM_CONSUMERS = {
    spec.name: partial(consumers.start_consumer, spec=spec) for spec in CLEAN_TABLES
} | {
    live.CURRENT_MATCHES.name: live.start_current_matches,
    live.VENUE_BOUNDARIES.name: live.start_venue_boundaries,
    scores.MATCH_SCORES.name: scores.start_match_scores,
}

# Maps a job parameter's type to the function that parses its command-line value.
ARGUMENT_CONVERTERS = {
    int: int,
    str: str,
    datetime.date: datetime.date.fromisoformat,
    FileFormat: find_format,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Start a session, run one command and stop the session."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("scorebook").setLevel(logging.INFO)
    spark_conf = (
        {SHARED_FOLDER: arguments.checkpoint_dir} if arguments.checkpoint_dir else {}
    )
    with build_session(arguments.master, spark_conf) as spark:
        run_command(spark, arguments)


def run_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command in an existing session and clean up its scratch tables on exit."""
    with scratch_scope(spark):
        arguments.command(spark, arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "scorebook", description="A Spark warehouse for ball-by-ball cricket records."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    parser.add_argument(
        "--checkpoint-dir",
        help=f"shared scratch folder, unless the cluster sets {SHARED_FOLDER}",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command_parser = subparsers.add_parser(
            name, help=summary, description=description
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    init_parser = add_command("init", _init_warehouse, _init_warehouse)
    init_parser.add_argument("folder")
    init_parser.add_argument(
        "--imports",
        help="a folder of existing Parquet tables to start from; it is never changed",
    )

    listen_parser = add_command("listen", _run_ingestion, _run_ingestion)
    listen_parser.add_argument("source")
    listen_parser.add_argument("target")
    listen_parser.add_argument("--poll-every", default=ingest.POLL_INTERVAL)
    listen_parser.add_argument("--watch-every", default=ingest.WATCH_INTERVAL)
    for subparser in (init_parser, listen_parser):
        subparser.add_argument(
            "--file-format",
            type=find_format,
            help="the name of a format, or a JSON file with one",
        )

    follow_parser = add_command("follow", _run_consumers, _run_consumers)
    follow_parser.add_argument("folder")
    follow_parser.add_argument("tables", nargs="+", choices=STREAM_CONSUMERS)
    follow_parser.add_argument("--every", default="1 minute")

    sql_parser = add_command("sql", _run_sql, _run_sql)
    sql_parser.add_argument("folder")
    sql_parser.add_argument("statement")
    _add_result_options(sql_parser)

    for name, job in discover_jobs().items():
        subparser = add_command(name, job, partial(_run_job, job))
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
        _add_result_options(subparser)
    return parser


def _init_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create a warehouse, either empty or from existing tables."""
    create_warehouse(
        spark, arguments.folder, arguments.imports, file_format=arguments.file_format
    )


def _run_ingestion(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest files from a landing area's polled and watched directories until stopped."""
    warehouse = create_warehouse(
        spark, arguments.target, file_format=arguments.file_format
    )
    polled_landing, watched_landing = (
        open_landing(spark, arguments.source, load_path)
        for load_path in (POLLED, WATCHED)
    )
    await_all(
        [
            ingest.start_scheduled_load(
                warehouse, polled_landing, arguments.poll_every
            ),
            ingest.start_auto_ingest(warehouse, watched_landing, arguments.watch_every),
            arrivals.start_overlooked_file_scanner(
                warehouse, open_landing(spark, arguments.source), arguments.poll_every
            ),
        ]
    )


def _run_consumers(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Stream updates into clean or live tables until stopped."""
    warehouse = open_warehouse(spark, arguments.folder)
    await_all(
        STREAM_CONSUMERS[name](warehouse, every=arguments.every)
        for name in arguments.tables
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a SQL query with the warehouse tables registered as views."""
    open_warehouse(spark, arguments.folder).create_views()
    _output_result(spark.sql(arguments.statement), arguments)


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, arguments: argparse.Namespace
) -> None:
    job_kwargs = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    _output_result(job(spark, **job_kwargs), arguments)


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.where:
        result_df = result_df.filter(arguments.where)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.show, truncate=False)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=ARGUMENT_CONVERTERS[value_type])
    else:
        option = f"--{parameter.name.replace('_', '-')}"
        nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
        parser.add_argument(
            option,
            type=ARGUMENT_CONVERTERS[value_type],
            nargs=nargs,
            default=parameter.default,
        )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--where", help="SQL condition on the result, such as 'match_type_number = 17'"
    )
    parser.add_argument("--output", help="new folder for the whole result as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows to print without --output"
    )
