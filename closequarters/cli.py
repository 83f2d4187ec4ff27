"""Find close encounters between vessels in AIS position reports."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from closequarters.catalog import get_queries, get_streams
from closequarters.jobs.incident_register import update_from_folder
from closequarters.jobs.landing import land_files, read_landed_reports
from closequarters.jobs.publishing import CHARTS, investigate_folder
from closequarters.plans.inputs import Inputs
from closequarters.session import build_session
from closequarters.settings import DEFAULTS, Region, Settings
from closequarters.sources.daily_files import DAILY_FILE_PATTERN
from closequarters.sources.store import Store
from closequarters.sources.tables import SCHEMAS
from closequarters.streaming.feed import run_available_now, read_report_stream

_SETTING_NAMES = [
    field.name for field in fields(Settings) if isinstance(field.default, int | float)
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING, format="%(levelname)s %(message)s")
    try:
        options.run(options)
    except (FileNotFoundError, LookupError, PySparkException, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _get_spark_session() -> SparkSession:
    """Return the active SparkSession with its configuration unchanged, or create a new one."""
    try:
        return SparkSession.active()
    except PySparkException:
        return build_session()


def _build_settings(options: argparse.Namespace) -> Settings:
    setting_values = {name: getattr(options, name) for name in _SETTING_NAMES}
    return Settings(region=Region(*options.center, options.radius_m), **setting_values)


def _build_overrides_df(options: argparse.Namespace) -> DataFrame | None:
    if not options.override:
        return None
    return _get_spark_session().createDataFrame(
        dict(options.override).items(), SCHEMAS["type_overrides"]
    )


def _run_incident(options: argparse.Namespace) -> None:
    settings = _build_settings(options)
    spark = _get_spark_session()
    overrides = _build_overrides_df(options)
    dirs = (options.input_dir, options.output_dir)
    draw_chart = bool(options.chart)
    report = investigate_folder(
        spark, *dirs, overrides, settings, options.pattern, draw_chart
    )
    if report.isEmpty():
        print("No cargo ship and tug met within the limits.")
        return
    report.show(truncate=False, vertical=True)
    if draw_chart:
        chart = Store(spark, options.output_dir).read(CHARTS).first()
        options.chart.write_text(chart["svg"], encoding="utf-8")


def _register(options: argparse.Namespace) -> None:
    dirs = options.input_dir, options.output_dir
    job_args = _build_overrides_df(options), _build_settings(options), options.pattern
    update_from_folder(_get_spark_session(), *dirs, *job_args).orderBy(
        "cpa_sep_m"
    ).show(truncate=False)


def _run_land(options: argparse.Namespace) -> None:
    store = Store(_get_spark_session(), options.store_dir)
    ledger = land_files(store, options.input_dir, options.pattern)
    ledger.groupBy("verdict").agg({"file_name": "count", "landed_rows": "sum"}).show()
    if options.output:
        read_landed_reports(store).write.parquet(options.output)


def _run_query(options: argparse.Namespace) -> None:
    query = get_queries()[options.name]
    query_kwargs = {}
    if options.store_dir:
        if "store_dir" not in inspect.signature(query).parameters:
            raise ValueError(f"{options.name} keeps no stored tables")
        query_kwargs["store_dir"] = options.store_dir
    _write_or_show(
        query(
            _get_spark_session(),
            options.data_dir,
            _build_settings(options),
            **query_kwargs,
        ),
        options,
    )


def _run_stream(options: argparse.Namespace) -> None:
    job = get_streams()[options.name]
    inputs = Inputs(_get_spark_session(), options.data_dir)
    lookup_names = inspect.signature(job).parameters.keys() & {"overrides", "areas"}
    lookups = {name: getattr(inputs, name) for name in lookup_names}
    reports = read_report_stream(inputs.spark, options.inbox_dir)
    writer = job(
        reports, options.store_dir, settings=_build_settings(options), **lookups
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _run_table(options: argparse.Namespace) -> None:
    _write_or_show(
        Store(_get_spark_session(), options.store_dir).read(options.name),
        options,
        options.partition_by,
    )


def _run_list(_: argparse.Namespace) -> None:
    for command, jobs in (("query", get_queries()), ("stream", get_streams())):
        for name, job in jobs.items():
            print(f"{command} {name}: {job.__doc__.splitlines()[0].replace('``', '')}")


def _write_or_show(
    df: DataFrame, options: argparse.Namespace, partition_by: str | None = None
) -> None:
    if options.output:
        df.write.parquet(options.output, partitionBy=partition_by)
    else:
        df.show(truncate=False)


def _parse_override(text: str) -> tuple[int, str]:
    mmsi, vessel_type = text.split("=", 1)
    return int(mmsi), vessel_type


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="closequarters", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    summary = "report and save the closest encounter in a folder of CSV files"
    incident = add_command(
        "incident", _run_incident, summary, "input_dir", "output_dir"
    )
    incident.add_argument(
        "--chart", type=Path, help="also draw the incident to this SVG file"
    )
    summary = (
        "bring the register of episodes up to date with the new CSV files of a folder"
    )
    register = add_command("register", _register, summary, "input_dir", "output_dir")
    for search_parser in (incident, register):
        search_parser.add_argument(
            "--pattern", default=DAILY_FILE_PATTERN, help="which files to read"
        )
        search_parser.add_argument(
            "--override",
            action="append",
            type=_parse_override,
            metavar="MMSI=TYPE",
            help="set a vessel's type by hand; may be repeated",
        )
        _add_settings_arguments(search_parser)

    land = add_command(
        "land", _run_land, "land new CSV files in a raw table", "input_dir", "store_dir"
    )
    land.add_argument(
        "--pattern", default=DAILY_FILE_PATTERN, help="which file names to read"
    )
    land.add_argument(
        "--output", help="write all landed rows as a new position_reports table"
    )

    query = add_command(
        "query", _run_query, "run a named query over a folder of tables"
    )
    query.add_argument("name", choices=get_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--store-dir", help="where a query that stores tables keeps them"
    )
    query.add_argument("--output", help="write all rows to this new Parquet folder")
    _add_settings_arguments(query)

    stream = add_command(
        "stream", _run_stream, "feed arriving Parquet files through a named stream"
    )
    stream.add_argument("name", choices=get_streams(), metavar="name")
    stream.add_argument("inbox_dir", help="where files of position reports appear")
    stream.add_argument("data_dir", help="holds the overrides and the watched areas")
    stream.add_argument("store_dir")
    stream.add_argument(
        "--every", help='keep running, with a batch at this interval: "5 minutes"'
    )
    _add_settings_arguments(stream)

    table = add_command("table", _run_table, "read a stored table", "store_dir", "name")
    table.add_argument(
        "--output", help="write the rows in force to this new Parquet folder"
    )
    table.add_argument(
        "--partition-by", metavar="COLUMN", help="divide that folder, as by date"
    )

    add_command("list", _run_list, "list the named queries and streams")
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings")
    region = DEFAULTS.region
    help_text = "default: %(default)s"
    center = (region.center_lat, region.center_lon)
    group.add_argument(
        "--center",
        nargs=2,
        type=float,
        default=center,
        metavar=("LAT", "LON"),
        help=help_text,
    )
    group.add_argument(
        "--radius-m", type=float, default=region.radius_m, metavar="N", help=help_text
    )
    for name in _SETTING_NAMES:
        flag = "--" + name.replace("_", "-")
        default = getattr(DEFAULTS, name)
        if isinstance(default, bool):
            group.add_argument(flag, action="store_true")
        else:
            group.add_argument(
                flag, type=type(default), default=default, metavar="N", help=help_text
            )
