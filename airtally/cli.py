"""CLI for ``python -m airtally``: ``list``, ``init``, ``upload``, ``clean``, ``run`` and ``sql``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airtally.plans.publish import clean_csv
from airtally.plans.report import catalog_inputs, expose_to_sql
from airtally.queries import (
    analyses,
    cleaning,
    dashboard,
    health,
    ingestion,
    learning,
    live,
    quality,
    steps,
)
from airtally.session import build_session, new_scratch_path
from airtally.sources.csv_files import read_as_uploads
from airtally.sources.destination import DEFAULT_DATABASE, Destination
from airtally.sources.starter import build_seed_tables
from airtally.sources.tables import Tables

ENTRY_POINT_MODULES = (
    ingestion,
    cleaning,
    quality,
    analyses,
    dashboard,
    health,
    learning,
    live,
    steps,
)


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all public job and query functions, keyed by name."""
    return {
        name: member
        for module in ENTRY_POINT_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airtally", description="Hourly air and weather jobs."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs and queries").set_defaults(
        command=_list
    )

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.set_defaults(command=handler)
        return subparser

    init_parser = add_command(
        "init", _init, "create the lookup tables in a new data folder"
    )
    init_parser.add_argument("--weather-endpoint", required=True)
    init_parser.add_argument("--air-quality-endpoint", required=True)

    upload_parser = add_command(
        "upload", _upload, "add delivered CSV files to the data folder"
    )
    upload_parser.add_argument("files", help="a file, folder or pattern")

    clean_parser = add_command(
        "clean", _clean, "clean and publish raw CSV of any size, given its path"
    )
    clean_parser.add_argument("files", help="a file, folder or pattern")
    clean_parser.add_argument(
        "--output", required=True, help="folder for the clean table, CSV and counts"
    )
    clean_parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="database for the tables"
    )

    sql_parser = add_command(
        "sql", _sql, "query the input tables and clean_air_weather with Spark SQL"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--database", default="airtally_inputs", help="database to list the tables in"
    )

    run_parser = add_command("run", _run, "run a job or query")
    run_parser.add_argument("name", choices=get_entry_points(), metavar="name")
    run_parser.add_argument(
        "--output", help="folder for what a job writes; use it again to resume"
    )
    run_parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="database for a job's tables"
    )
    run_parser.add_argument(
        "--pollutant", help="restrict a dashboard query to one pollutant"
    )
    for command_parser in (clean_parser, run_parser, sql_parser):
        command_parser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, entry_point in get_entry_points().items():
        print(f"{name:31}{inspect.getdoc(entry_point).splitlines()[0]}")


def _init(options: argparse.Namespace) -> None:
    spark = build_session()
    endpoints = {
        "weather": options.weather_endpoint,
        "air_quality": options.air_quality_endpoint,
    }
    for name, seed_df in build_seed_tables(spark, endpoints).items():
        seed_df.write.parquet(Tables(spark, options.data).path(name))


def _upload(options: argparse.Namespace) -> None:
    tables = Tables(build_session(), options.data)
    uploads_df = read_as_uploads(
        tables.spark, options.files, tables.next_id("csv_uploads", "upload_id")
    )
    uploads_df.write.mode("append").parquet(tables.path("csv_uploads"))


def _clean(options: argparse.Namespace) -> None:
    spark = build_session()
    destination = Destination(spark, options.output, options.database)
    _save_or_show(
        clean_csv(options.files, Tables(spark, options.data).city_aliases, destination),
        options,
    )


def _sql(options: argparse.Namespace) -> None:
    spark = build_session()
    tables = Tables(spark, options.data)
    destination = Destination(spark, new_scratch_path(spark, "sql"), options.database)
    if (
        "published_readings" in catalog_inputs(tables, destination)
        or tables.live_clean_table.exists()
    ):
        expose_to_sql(tables, destination)
    spark.catalog.setCurrentDatabase(options.database)
    _save_or_show(spark.sql(options.statement), options)


def _run(options: argparse.Namespace) -> None:
    entry_point = get_entry_points()[options.name]
    parameters = inspect.signature(entry_point).parameters
    if ("destination" in parameters) != bool(options.output):
        message = (
            "needs --output"
            if "destination" in parameters
            else "writes nothing; use --save"
        )
        raise SystemExit(f"{options.name} {message}")
    if options.pollutant and "pollutant" not in parameters:
        raise SystemExit(f"{options.name} takes no --pollutant")

    spark = build_session()
    kwargs = {"pollutant": options.pollutant} if options.pollutant else {}
    if options.output:
        kwargs["destination"] = Destination(spark, options.output, options.database)
    _save_or_show(entry_point(spark, options.data, **kwargs), options)


def _save_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)
