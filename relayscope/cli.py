"""Command-line interface."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from relayscope.catalog import JOBS, LIVE_JOBS, JOBS_BY_CATEGORY
from relayscope.plans.backfill import backfill, summarize_backfill
from relayscope.plans.fleet import publish_edition
from relayscope.plans.sql_access import VIEWS, run_sql
from relayscope.session import get_session
from relayscope.sinks.cells import records_from_cells
from relayscope.sinks.records import RecordTable
from relayscope.sources.streams import (
    TopicLists,
    read_folder_stream,
    read_kafka_stream,
    read_topic_folder_stream,
)
from relayscope.sources.synthetic import Traffic
from relayscope.sources.tables import read_lines, table_path
from relayscope.streaming.job import LiveJob
from relayscope.streaming.live_sql import query_monitor
from relayscope.streaming.minutes import ServerSource


class UsageError(Exception):
    """Raised when the arguments parse but are invalid for the selected job."""


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _accepts_parameter(target: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(target).parameters


def _call_with_options(target: Callable, *args, **options):
    try:
        inspect.signature(target).bind(*args, **options)
    except TypeError as error:
        raise UsageError(f"{target.__name__}: {error}") from error
    return target(*args, **options)


def _write_or_show(df: DataFrame, result_dir: str | None) -> None:
    if result_dir:
        df.write.parquet(result_dir)
    else:
        df.show(truncate=60)


def _list(_: argparse.Namespace) -> None:
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(f"\n{category}")
        for job in jobs:
            print(f"  {job.__name__:<31}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    job, options = JOBS[args.job], dict(args.set)
    if args.output:
        if not _accepts_parameter(job, "output_dir"):
            raise UsageError(
                f"{args.job} keeps no tables of its own; use --result to store its rows"
            )
        options["output_dir"] = args.output
    _write_or_show(
        _call_with_options(job, get_session(), args.data_dir, **options), args.result
    )


def _sql(args: argparse.Namespace) -> None:
    _write_or_show(run_sql(get_session(), args.data_dir, args.query), args.result)


def _live_sql(args: argparse.Namespace) -> None:
    spark = _open_record_table(f"{args.output}/records").spark
    _write_or_show(query_monitor(spark, args.output, args.query), args.result)


def _backfill(args: argparse.Namespace) -> None:
    records = backfill(
        get_session(), args.publish_dir, args.relay_dir, args.servers_dir, args.output
    )
    summarize_backfill(records).orderBy("event_hour", ascending=False).show()


def _read_server_list(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.parquet(path)
        if path.rstrip("/").endswith(".parquet")
        else read_lines(spark, path)
    )


def _read_message_stream(args: argparse.Namespace, job: LiveJob) -> DataFrame:
    options = dict(option.partition("=")[::2] for option in args.source_option)
    try:
        topics = TopicLists(args.publish_topics, args.relay_topics)
        if args.kafka:
            return read_kafka_stream(job.spark, args.kafka, job.logs, topics, **options)
    except ValueError as error:
        raise UsageError(str(error)) from error
    if args.topics_dir:
        return read_topic_folder_stream(job.spark, args.topics_dir, topics, **options)
    log_dirs = {log.name: getattr(args, f"{log.name}_dir") for log in job.logs}
    if not all(log_dirs.values()):
        dir_flags = " and ".join(f"--{name}-dir" for name in log_dirs)
        raise UsageError(f"{args.job} needs --kafka, or {dir_flags}, or --topics-dir")
    return read_folder_stream(job.spark, **log_dirs, **options)


def _live(args: argparse.Namespace) -> None:
    spark = get_session()
    job_class = LIVE_JOBS[args.job]
    options = dict(args.set)
    if _accepts_parameter(job_class, "servers"):
        if not args.servers:
            raise UsageError(f"{args.job} needs --servers")
        options["servers"] = ServerSource(
            _read_server_list(spark, args.servers), args.editions
        )
    job = _call_with_options(job_class, spark, args.output, **options)
    job.start(
        _read_message_stream(args, job), args.checkpoint, args.catch_up
    ).awaitTermination()


def _add_edition(args: argparse.Namespace) -> None:
    publish_edition(
        _read_server_list(get_session(), args.servers),
        args.editions,
        datetime.now(timezone.utc),
    )


def _open_record_table(path: str) -> RecordTable:
    table = RecordTable(get_session(), path)
    if table.is_new():
        raise UsageError(f"{path} holds no record table")
    return table


def _compact_records(args: argparse.Namespace) -> None:
    table = _open_record_table(args.table)
    table.compact()
    print(
        "No longer needed once running readers have ended:",
        *table.superseded_folders(),
        sep="\n",
    )


def _export_records(args: argparse.Namespace) -> None:
    _open_record_table(args.table).read().write.parquet(
        table_path(args.data_dir, "record_store")
    )


def _import_cells(args: argparse.Namespace) -> None:
    table = RecordTable(get_session(), args.table)
    if not table.is_new():
        raise UsageError(f"{args.table} already holds records")
    table.replace(records_from_cells(table.spark.read.parquet(args.cells)))


def _generate(args: argparse.Namespace) -> None:
    spark = get_session()
    traffic = _call_with_options(Traffic, faulty=args.faulty, **dict(args.set))
    publish, relay = traffic.logs(spark)
    for name, df in {
        "publish_log": publish,
        "relay_log": relay,
        "server_info": traffic.server_list(spark),
    }.items():
        df.write.parquet(table_path(args.data_dir, name))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="relayscope", description="Find what is to blame for bad send rates."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, description: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    options_parser = argparse.ArgumentParser(add_help=False)
    result_parser = argparse.ArgumentParser(add_help=False)
    options_parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    result_parser.add_argument(
        "--result",
        help="a new folder for the returned rows; without it, the first ones are shown",
    )

    add_command("list", _list, "List the jobs that 'run' knows.")

    add_arg = add_command(
        "run", _run, "Run a job over archived tables.", options_parser, result_parser
    )
    add_arg("job", choices=JOBS, metavar="job")
    add_arg("data_dir", help="the folder of the input tables")
    add_arg("--output", help="the folder in which the job keeps its own tables")

    add_arg = add_command(
        "sql",
        _sql,
        f"Run SQL over the views {' and '.join(VIEWS)} of archived logs.",
        result_parser,
    )
    add_arg("data_dir")
    add_arg("query")

    add_arg = add_command(
        "live-sql",
        _live_sql,
        "Run SQL over stored_records, live_window and live_clock.",
        result_parser,
    )
    add_arg("output", help="the output folder of a live monitor")
    add_arg("query")

    add_arg = add_command(
        "backfill",
        _backfill,
        "Load logs from text files into records partitioned by event hour.",
    )
    for name in ("publish_dir", "relay_dir", "servers_dir", "output"):
        add_arg(name)

    add_arg = add_command(
        "live",
        _live,
        "Start a live job, or resume it from its checkpoint.",
        options_parser,
    )
    add_arg("job", choices=LIVE_JOBS)
    add_arg(
        "--output", required=True, help="the folder in which the job keeps its tables"
    )
    add_arg(
        "--checkpoint",
        help="the checkpoint folder; by default it lies in the output folder",
    )
    add_arg("--kafka", metavar="BROKERS")
    add_arg(
        "--publish-topics",
        default=TopicLists.publish,
        help="the topics of device reports, comma-separated",
    )
    add_arg(
        "--relay-topics", default=TopicLists.relay, help="the same for relay messages"
    )
    add_arg(
        "--topics-dir",
        help="a folder that stands in for Kafka: Parquet files of messages with their topic",
    )
    add_arg(
        "--publish-dir",
        help="a folder of Parquet files that stands in for the topic of device reports",
    )
    add_arg("--relay-dir", help="the same for relay messages")
    add_arg(
        "--source-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of Spark's source",
    )
    add_arg(
        "--servers",
        help="the server list: text, or Parquet if the path ends in .parquet",
    )
    add_arg(
        "--editions",
        help="the table of later editions of the list, which take over at the daily reload",
    )
    add_arg(
        "--catch-up",
        action="store_true",
        help="work off the messages that are there, then stop",
    )

    add_arg = add_command(
        "add-edition", _add_edition, "Put a new edition of the server list in place."
    )
    add_arg("servers")
    add_arg("editions")

    add_arg = add_command(
        "compact-records",
        _compact_records,
        "Merge a record table's changes into one snapshot.",
    )
    add_arg(
        "table", help="the folder 'records' in the output of the live monitor or ingest"
    )

    add_arg = add_command(
        "export-records",
        _export_records,
        "Give a data folder a record table as its record_store.",
    )
    add_arg("table")
    add_arg("data_dir")

    add_arg = add_command(
        "import-cells",
        _import_cells,
        "Start a record table from a dump of a wide-column store.",
    )
    add_arg(
        "cells",
        help="Parquet with row_key, family, qualifier, cell_value and written_at",
    )
    add_arg("table")

    add_arg = add_command(
        "generate",
        _generate,
        "Write made-up logs and a server list to a new data folder.",
        options_parser,
    )
    add_arg("data_dir")
    add_arg(
        "--faulty",
        nargs="*",
        default=[],
        metavar="ENTITY",
        help="such as room-1, server-7 or device-42",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except UsageError as error:
        parser.error(str(error))
