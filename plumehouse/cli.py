"""Run the lakehouse's batch jobs, stream consumers and queries, or SQL over a stored lake."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from plumehouse import queries
from plumehouse.jobs import (
    archive,
    catalog,
    compaction,
    curate,
    history,
    incremental,
    ingest,
    quality,
    refine,
    refresh,
    training,
)
from plumehouse.plans.weather import Forecasts
from plumehouse.session import create_cluster_session, create_local_session
from plumehouse.sources.lake import LAYOUT, Lake
from plumehouse.streaming import alerts, incidents, monitoring, unique
from plumehouse.streaming.archive import start_archive, start_decoding
from plumehouse.streaming.consumer import Consumer, await_all
from plumehouse.streaming.fanout import Fanout
from plumehouse.streaming.source import read_metric_points, read_records

JOBS = [
    ingest.publish_api_pages,
    ingest.decode_latest_cycle,
    ingest.decode_all_cycles,
    ingest.land_raw_readings,
    ingest.land_new_readings,
    ingest.land_raw_weather,
    ingest.land_archived_readings,
    refine.refine_readings,
    refine.refine_weather,
    refine.replace_weather_cycles,
    archive.refine_archive_files,
    archive.compact_archive_files,
    compaction.compact_stream_archive,
    history.backfill_history,
    history.refine_history,
    history.quarantine_history,
    history.extract_history,
    incremental.merge_new_readings,
    incremental.catch_up_readings,
    incremental.upsert_readings,
    quality.check_quality,
    curate.build_fact,
    curate.extend_fact,
    curate.build_dimensions,
    curate.build_station_versions,
    refresh.scheduled_refresh,
    refresh.incremental_refresh,
    catalog.register_tables,
    training.build_station_hours,
    training.train_next_day_model,
    training.train_hazard_risk_model,
    training.predict_next_day,
    training.predict_hazard_risk,
    training.cluster_stations,
]

# Maps each stream consumer to its start function and required lake tables.
CONSUMERS = {
    "archive": (start_archive, []),
    "decode": (start_decoding, []),
    "hazard_alerts": (alerts.start_hazard_alerts, []),
    "guideline_alerts": (alerts.start_guideline_alerts, ["dim_pollutant"]),
    "wind_alerts": (alerts.start_wind_alerts, ["refine_weather"]),
    "deduplicate": (unique.start_deduplication, []),
    "hourly_means": (unique.start_hourly_means, []),
    "particle_ratios": (unique.start_particle_ratios, []),
    "hazard_episodes": (incidents.start_hazard_episodes, []),
    "alert_state": (incidents.start_alert_state, []),
    "lag_watch": (monitoring.start_lag_watch, []),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plumehouse").setLevel(logging.INFO)
    args.run(
        spark
        or (
            create_local_session(args.local) if args.local else create_cluster_session()
        ),
        args,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("plumehouse", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_job_commands(
        commands.add_parser("job", help="run a batch job and print its report")
    )
    _add_consumer_commands(commands.add_parser("stream", help="run a stream consumer"))

    query_parser = commands.add_parser(
        "query", help="compute a data product from landed tables or a stored lake"
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in queries.discover_queries().items():
        subparser = _add_subcommand(query_subparsers, name, function, _run_query)
        subparser.add_argument("data_dir")
        _add_result_options(subparser)

    sql_parser = commands.add_parser(
        "sql", help="run Spark SQL over the tables of a stored lake"
    )
    sql_parser.add_argument("lake_root")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(run=_run_sql)
    _add_result_options(sql_parser)
    return parser


def _add_subcommand(
    subparsers, name: str, function: Callable, handler: Callable
) -> ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function, run=handler)
    return parser


def _add_job_commands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_parameter_options(
            _add_subcommand(subparsers, job.__name__, job, _run_job), job
        )


def _add_parameter_options(parser: ArgumentParser, function: Callable) -> None:
    """Add a CLI option for each parameter, expanding dataclasses into one option per field."""
    for name, (param_type, default) in _inspect_parameters(function).items():
        kwargs = (
            {"required": True}
            if default is inspect.Parameter.empty
            else {"default": default}
        )
        if is_dataclass(param_type):
            _add_parameter_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(
                _to_option_flag(name), action=BooleanOptionalAction, **kwargs
            )
        else:
            parser.add_argument(
                _to_option_flag(name),
                type=(
                    param_type.fromisoformat
                    if param_type in (date, datetime)
                    else param_type
                ),
                **kwargs,
            )


def _add_consumer_commands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="CONSUMER")
    record_commands = [_add_subcommand(subparsers, "fanout", Fanout, _run_fanout)]
    for name, (start_fn, tables) in CONSUMERS.items():
        record_commands.append(
            _add_subcommand(subparsers, name, start_fn, _run_consumer)
        )
        record_commands[-1].set_defaults(tables=tables)
        for table in tables:
            record_commands[-1].add_argument(
                _to_option_flag(table), required=True, help="where that table is stored"
            )
    alarms_command = _add_subcommand(
        subparsers, "metric_alarms", monitoring.start_metric_alarms, _run_alarms
    )
    alarms_command.add_argument(
        "--rules",
        type=_alarm_rules,
        default=monitoring.ALARM_RULES,
        help="a JSON list of rules",
    )
    for command in [*record_commands, alarms_command]:
        command.add_argument(
            "source", help="the folder in which the stream's Parquet files land"
        )
        command.add_argument(
            "folder", help="where the consumer keeps its tables and its progress"
        )
        command.add_argument(
            "--every",
            help="an interval such as '10 seconds'; without one, catch up and stop",
        )
        command.add_argument("--files-per-batch", type=int)
    for command in record_commands:
        command.add_argument(
            "--starting-at",
            type=datetime.fromisoformat,
            help="skip what arrived before this time",
        )
        command.add_argument(
            "--spread",
            action="store_true",
            help="decode each batch on all cores, however few its files",
        )


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; without one, show the start",
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _to_option_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _inspect_parameters(function: Callable) -> dict[str, tuple[type, Any]]:
    """Return the type and default of each parameter except ``spark``, unwrapping optional types."""
    hints = get_type_hints(function)
    return {
        name: ((get_args(hints[name]) or [hints[name]])[0], parameter.default)
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    }


def _build_kwargs(function: Callable, args: Namespace) -> dict[str, Any]:
    return {
        name: (
            param_type(**_build_kwargs(param_type, args))
            if is_dataclass(param_type)
            else getattr(args, name)
        )
        for name, (param_type, _) in _inspect_parameters(function).items()
    }


def _alarm_rules(text: str) -> list[monitoring.AlarmRule]:
    return [monitoring.AlarmRule(**rule) for rule in json.loads(text)]


def _run_job(spark: SparkSession, args: Namespace) -> None:
    print(json.dumps(args.function(spark, **_build_kwargs(args.function, args))))


def _run_consumer(spark: SparkSession, args: Namespace) -> None:
    def read_table(name: str) -> DataFrame:
        return LAYOUT[name].table.read(spark, getattr(args, name))

    def read_weather() -> Forecasts:
        return Forecasts(read_table("refine_weather"))

    inputs = [
        read_weather if name == "refine_weather" else read_table(name)
        for name in args.tables
    ]
    await_all(
        args.function(_read_source_records(spark, args), _build_consumer(args), *inputs)
    )


def _run_fanout(spark: SparkSession, args: Namespace) -> None:
    await_all(
        *Fanout.like(_build_consumer(args)).start(_read_source_records(spark, args))
    )


def _run_alarms(spark: SparkSession, args: Namespace) -> None:
    points = read_metric_points(spark, args.source, args.files_per_batch)
    await_all(monitoring.start_metric_alarms(points, _build_consumer(args), args.rules))


def _run_query(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(args.function(spark, args.data_dir), args)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    lake = Lake(args.lake_root)
    for name in lake.stored(spark):
        lake.read(spark, name).createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args)


def _build_consumer(args: Namespace) -> Consumer:
    return Consumer(args.folder, args.every)


def _read_source_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_records(
        spark, args.source, args.starting_at, args.files_per_batch, args.spread
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
