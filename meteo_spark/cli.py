"""Command-line interface. Failed commands report an error and exit with a non-zero code."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from pathlib import Path

from pyspark.sql import DataFrame

from meteo_spark.jobs import all_jobs
from meteo_spark.plans import history
from meteo_spark.plans.adhoc import register_table_views
from meteo_spark.plans.analyses import ANALYSES, CITIES, analyse
from meteo_spark.plans.build import build_warehouse
from meteo_spark.quality.deliveries import ACCEPTED_LINES, quarantine_lines
from meteo_spark.schemas import CITIES_SCHEMA, OBSERVATIONS_SCHEMA, POLLS_SCHEMA
from meteo_spark.session import build_session
from meteo_spark.sources.csv_files import delivered_rows, read_city_files, read_inbox
from meteo_spark.sources.topic import FolderTopic, KafkaTopic, Topic
from meteo_spark.sources.warehouse import Warehouse
from meteo_spark.storage import scratch_scope
from meteo_spark.streaming import hourly_history, retention, scoring, windows
from meteo_spark.streaming.compaction import compact_log
from meteo_spark.streaming.consumer import STREAMS, STREAMS_WITH_CITIES, consume_topic
from meteo_spark.streaming.inbox import start_inbox
from meteo_spark.streaming.publish import publish_readings
from meteo_spark.streaming.runner import EVERY_MINUTE, AVAILABLE_NOW
from meteo_spark.streaming.views import register_live_views

LOAD_MODES = {
    "append": history.append_delivery,
    "reload": history.reload_cities,
    "upsert": history.upsert_delivery,
}


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.database)


def _build_topic(options: argparse.Namespace) -> Topic:
    topic_options = dict(options.topic_option)
    if options.kafka:
        return KafkaTopic(options.kafka, options.topic, topic_options)
    return FolderTopic(options.topic_folder, topic_options)


def _parse_value(value: str) -> object:
    """Parse a JSON value such as a number, ``true``, ``false`` or ``null``, falling back to the raw string."""
    try:
        return json.loads(value.lower())
    except ValueError:
        return value


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name:34}{job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on a folder of input tables."""
    _write_or_show(all_jobs()[options.job](build_session(), options.data_dir), options)


def _import_history(options: argparse.Namespace) -> None:
    """Initialize a warehouse's history table from Parquet observations."""
    warehouse = _open_warehouse(options)
    if warehouse.has_files(history.HISTORY):
        raise SystemExit(f"{warehouse.folder} has a history already")
    observations = warehouse.spark.read.schema(OBSERVATIONS_SCHEMA).parquet(
        options.observations
    )
    history.import_history(warehouse, observations)


def _read_pending_lines(
    warehouse: Warehouse, options: argparse.Namespace
) -> AbstractContextManager[DataFrame]:
    if not options.inbox:
        return nullcontext(read_city_files(warehouse.spark, options.city))
    # Reload, upsert and quarantine all depend on the full set of files, so read the whole inbox.
    if options.mode != "append" or options.quarantine:
        return nullcontext(read_inbox(warehouse.spark, options.inbox))
    return history.unfinished_lines(warehouse, options.inbox)


def _build_warehouse(options: argparse.Namespace) -> None:
    """Load city CSV files into the history table and rebuild its summary tables."""
    warehouse = _open_warehouse(options)
    with _read_pending_lines(warehouse, options) as lines:
        if options.quarantine:
            quarantine_lines(warehouse, lines)
        rows = (
            warehouse.read(ACCEPTED_LINES)
            if options.quarantine
            else delivered_rows(lines)
        )
        build_warehouse(warehouse, rows, LOAD_MODES[options.mode], options.incremental)


def _import_cities(options: argparse.Namespace) -> None:
    """Import the cities dimension table, required by analyses that compare or name cities."""
    warehouse = _open_warehouse(options)
    warehouse.replace(
        CITIES, warehouse.spark.read.schema(CITIES_SCHEMA).parquet(options.cities)
    )


def _run_report(options: argparse.Namespace) -> None:
    """Run a report, climate statistic, quality check or model on a warehouse's stored tables."""
    analysis_options = {name: _parse_value(value) for name, value in options.option}
    _write_or_show(
        analyse(_open_warehouse(options), options.analysis, **analysis_options), options
    )


def _sql(options: argparse.Namespace) -> None:
    """Run an SQL statement against a warehouse's tables."""
    warehouse = _open_warehouse(options)
    register_table_views(warehouse)
    register_live_views(warehouse)
    _write_or_show(
        warehouse.spark.sql(
            options.statement or options.file.read_text(encoding="utf-8")
        ),
        options,
    )


def _publish(options: argparse.Namespace) -> None:
    """Publish the successful polls from a Parquet table to the topic."""
    publish_readings(
        build_session().read.schema(POLLS_SCHEMA).parquet(options.polls),
        _build_topic(options),
    )


def _prepare_live(options: argparse.Namespace) -> None:
    """Bootstrap the streaming jobs from historical data: cities, hourly means, normals and the nowcast model."""
    warehouse = _open_warehouse(options)
    observations = history.read_history(warehouse)
    _import_cities(options)
    hourly_history.seed_hourly_history(warehouse, observations)
    scoring.store_normals(warehouse, observations)
    scoring.train_nowcast(warehouse, observations)


def _run_live_streams(options: argparse.Namespace) -> None:
    """Consume the topic into a warehouse's live tables."""
    consume_topic(
        _build_topic(options),
        _open_warehouse(options),
        options.streams,
        options.trigger,
    ).await_termination()


def _archive_raw(options: argparse.Namespace) -> None:
    """Move completed days from the raw_by_day stream to the compacted archive. The stream must be stopped."""
    retention.archive_finished_days(_open_warehouse(options))


def _compact_window_tables(options: argparse.Namespace) -> None:
    """Compact the window tables' new micro-batches into tables with one row per window."""
    warehouse = _open_warehouse(options)
    for table in windows.WINDOW_TABLES:
        compact_log(warehouse, table)


def _watch_inbox(options: argparse.Namespace) -> None:
    """Append city CSV files to the history table as they arrive in a folder."""
    start_inbox(
        options.inbox, _open_warehouse(options), options.trigger
    ).awaitTermination()


def _add_warehouse_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("warehouse", help="folder of the tables")
    parser.add_argument(
        "--database", default="weather", help="their database in the catalog"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _add_key_value_arg(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="without --output, how many rows to show"
    )


def _add_topic_args(parser: argparse.ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka's bootstrap servers"
    )
    backend_group.add_argument(
        "--topic-folder", help="a folder that stands in for Kafka"
    )
    parser.add_argument("--topic", default="raw", help="the topic's name in Kafka")
    _add_key_value_arg(
        parser,
        "--topic-option",
        "an option of the source or sink, such as maxOffsetsPerTrigger=500000",
    )


def _add_trigger_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(trigger=EVERY_MINUTE)
    parser.add_argument(
        "--once",
        dest="trigger",
        action="store_const",
        const=AVAILABLE_NOW,
        help="catch up and stop",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meteo-spark", description="Batch and streaming weather analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *arg_adders: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_arguments in arg_adders:
            add_arguments(subparser)
        return subparser

    add_command("jobs", _list_jobs)

    run_parser = add_command("run", _run_job, _add_output_args)
    run_parser.add_argument(
        "job",
        choices=sorted(all_jobs()),
        metavar="job",
        help="one of those that `jobs` lists",
    )
    run_parser.add_argument("data_dir", help="folder of the input tables")

    add_command("import-history", _import_history, _add_warehouse_args).add_argument(
        "observations"
    )

    add_command("import-cities", _import_cities, _add_warehouse_args).add_argument(
        "cities", help="the register, in Parquet"
    )

    build_parser = add_command("build", _build_warehouse, _add_warehouse_args)
    input_group = build_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--inbox", help="folder with the files of each city in city=<code>/"
    )
    input_group.add_argument(
        "--city",
        nargs=2,
        action="append",
        metavar=("CODE", "PATH"),
        help="a city's file or folder",
    )
    build_parser.add_argument("--mode", choices=LOAD_MODES, default="append")
    build_parser.add_argument(
        "--incremental",
        action="store_true",
        help="redo only the touched part of the summaries",
    )
    build_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad lines aside instead of loading them",
    )

    report_parser = add_command(
        "report", _run_report, _add_warehouse_args, _add_output_args
    )
    report_parser.add_argument("analysis", choices=sorted(ANALYSES))
    _add_key_value_arg(
        report_parser,
        "--option",
        "a keyword option of the analysis, such as winter_only=true",
    )

    query_group = add_command(
        "sql", _sql, _add_warehouse_args, _add_output_args
    ).add_mutually_exclusive_group(required=True)
    query_group.add_argument("--statement", "-e")
    query_group.add_argument("--file", "-f", type=Path)

    add_command("publish", _publish, _add_topic_args).add_argument("polls")

    add_command("prepare-live", _prepare_live, _add_warehouse_args).add_argument(
        "cities", help="the register, in Parquet"
    )

    live_parser = add_command(
        "live",
        _run_live_streams,
        _add_warehouse_args,
        _add_topic_args,
        _add_trigger_args,
    )
    live_parser.add_argument(
        "--streams",
        nargs="+",
        choices=[*STREAMS, *STREAMS_WITH_CITIES],
        default=["live_tables"],
    )

    add_command("compact", _compact_window_tables, _add_warehouse_args)

    add_command("archive-raw", _archive_raw, _add_warehouse_args)

    add_command(
        "watch", _watch_inbox, _add_warehouse_args, _add_trigger_args
    ).add_argument("inbox")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meteo_spark").setLevel(logging.INFO)
    with scratch_scope():
        options.handler(options)
