"""Command-line interface for `spark-submit` and schedulers.

A job exits with 0 if it loaded or had nothing to load, with 3 if its input fails the quality gate, and with 4 if it
loaded but an error-severity check failed.
"""

import argparse
import importlib
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardworks.plans import jobs, repairs
from wardworks.plans.reports import model_sizes
from wardworks.plans.serving import PublishedStar
from wardworks.plans.warehouse import Warehouse
from wardworks.quality import gate
from wardworks.session import create_session
from wardworks.sources.api import ApiSource
from wardworks.sources.cursors import DATASET, DEFAULT_CURSOR
from wardworks.sources.http_api import HttpApi
from wardworks.sources.seeds import read_ward_map_csv
from wardworks.streaming.landing import Landing
from wardworks.streaming.refresh import refresh_from_landing

TOKEN_ENV_VAR = "WARDWORKS_API_TOKEN"

EXIT_REFUSED = 3
EXIT_CHECKS_FAILED = 4

_QUERY_PACKAGES = (
    "models",
    "sources",
    "quality",
    "analyses",
    "learning",
    "plans",
    "streaming",
)

REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "resolution_trend": lambda warehouse: PublishedStar(
        warehouse.model
    ).resolution_trend(),
    "repeat_complaints": lambda warehouse: PublishedStar(
        warehouse.model
    ).repeat_complaints(),
    "redistricting_shift": lambda warehouse: PublishedStar(
        warehouse.model
    ).redistricting_shift(),
    "star_export": lambda warehouse: warehouse.star().export(),
    "quality_report": lambda warehouse: warehouse.quality_report.read(),
    "model_sizes": model_sizes,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries that run on a data directory, keyed by name."""
    modules = [
        importlib.import_module(f"wardworks.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    raw_df = spark.read.parquet(options.raw)
    maps_df = read_ward_map_csv(spark, options.maps)
    return _report_job_result(
        jobs.build_warehouse(raw_df, maps_df, options.warehouse, options.run_time)
    )


def _refresh_api(spark: SparkSession, options: argparse.Namespace) -> int:
    if TOKEN_ENV_VAR not in os.environ:
        raise SystemExit(f"Set {TOKEN_ENV_VAR} to the API's access token")
    source = ApiSource(
        HttpApi(options.url),
        os.environ[TOKEN_ENV_VAR],
        options.dataset,
        options.cursor_column,
        options.start_after,
    )
    return _report_job_result(
        jobs.refresh_from_api(spark, source, options.warehouse, options.run_time)
    )


def _refresh_files(spark: SparkSession, options: argparse.Namespace) -> int:
    job_args = options.files, options.warehouse, options.run_time
    return _report_job_result(
        jobs.refresh_from_files(spark, *job_args, multiline=options.multiline)
    )


def _refresh_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    landing_zone = Landing(spark, options.landing, options.files_per_batch)
    return (
        0
        if refresh_from_landing(landing_zone, options.warehouse)
        else EXIT_CHECKS_FAILED
    )


def _set_maps(spark: SparkSession, options: argparse.Namespace) -> int:
    maps_df = read_ward_map_csv(spark, options.maps)
    return _report_job_result(
        jobs.apply_ward_maps(spark, maps_df, options.warehouse, options.run_time)
    )


def _gate(spark: SparkSession, options: argparse.Namespace) -> int:
    try:
        print(
            json.dumps(
                {
                    "rows": gate.require_loadable(
                        Warehouse(spark, options.warehouse).raw.read_if_exists()
                    )
                }
            )
        )
    except gate.IngestionError as error:
        print(json.dumps({"error": str(error)}))
        return EXIT_REFUSED
    return 0


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> int:
    return _report_job_result(
        repairs.roll_back_failed_loads(spark, options.warehouse, options.run_time)
    )


def _restore(spark: SparkSession, options: argparse.Namespace) -> int:
    return _report_job_result(
        repairs.restore_raw(spark, options.landing, options.warehouse, options.run_time)
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    Warehouse(spark, options.warehouse).publish(options.namespace)
    return 0


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    return _output_rows(
        REPORTS[options.name](Warehouse(spark, options.warehouse)), options
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    return _output_rows(discover_queries()[options.name](spark, options.data), options)


def _report_job_result(result: jobs.RunResult) -> int:
    print(
        json.dumps(
            {name: value for name, value in asdict(result).items() if value is not None}
        )
    )
    if result.outcome == jobs.Outcome.REFUSED:
        return EXIT_REFUSED
    return EXIT_CHECKS_FAILED if result.checks_passed is False else 0


def _output_rows(df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=40)
    return 0


def build_argument_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Parsed options include a `run` handler that takes a SparkSession and the options."""
    warehouse_args, run_time_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    run_time_args.add_argument(
        "--run-time",
        required=True,
        type=datetime.fromisoformat,
        help="the same again on a retry",
    )
    output_args.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, rows are printed",
    )
    output_args.add_argument(
        "--show", type=int, default=20, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="wardworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=list(parents)
        )
        subparser.set_defaults(run=handler)
        return subparser

    build_cmd = add_command(
        "build",
        _build,
        "build the warehouse from an existing raw table",
        warehouse_args,
        run_time_args,
    )
    build_cmd.add_argument(
        "--raw", required=True, help="the raw deliveries, as Parquet"
    )
    build_cmd.add_argument("--maps", required=True, help="the ward maps, as CSV")

    maps_cmd = add_command(
        "set-maps",
        _set_maps,
        "start an empty warehouse, or give one new ward maps",
        warehouse_args,
        run_time_args,
    )
    maps_cmd.add_argument("maps", help="the ward maps, as CSV")

    api_cmd = add_command(
        "refresh-api",
        _refresh_api,
        f"load new records, with the token in {TOKEN_ENV_VAR}",
        warehouse_args,
        run_time_args,
    )
    api_cmd.add_argument(
        "--url", required=True, help="the address under which the API's datasets lie"
    )
    api_cmd.add_argument("--dataset", default=DATASET)
    api_cmd.add_argument(
        "--cursor-column",
        default="created_date",
        choices=["created_date", "last_modified_date"],
    )
    api_cmd.add_argument(
        "--start-after",
        default=DEFAULT_CURSOR,
        help="the cursor to use while none is stored",
    )

    files_cmd = add_command(
        "refresh-files",
        _refresh_files,
        "load CSV exports and Parquet uploads",
        warehouse_args,
        run_time_args,
    )
    files_cmd.add_argument("files", nargs="+")
    files_cmd.add_argument(
        "--multiline",
        action="store_true",
        help="let quoted CSV fields hold line breaks",
    )

    stream_cmd = add_command(
        "refresh-stream",
        _refresh_stream,
        "load what has arrived in a landing folder",
        warehouse_args,
    )
    stream_cmd.add_argument("landing")
    stream_cmd.add_argument(
        "--files-per-batch", type=int, default=Landing.files_per_batch
    )

    add_command(
        "gate",
        _gate,
        "fail if the raw table is missing, is empty or has null request numbers",
        warehouse_args,
    )
    add_command(
        "withdraw",
        _withdraw,
        "take the loads that fail the gate back out",
        warehouse_args,
        run_time_args,
    )
    restore_cmd = add_command(
        "restore-raw",
        _restore,
        "make a new raw table of a folder's Parquet files",
        warehouse_args,
        run_time_args,
    )
    restore_cmd.add_argument("landing")

    publish_cmd = add_command(
        "publish",
        _publish,
        "keep the models as lasting views in a schema of the catalog",
        warehouse_args,
    )
    publish_cmd.add_argument("namespace")

    report_cmd = add_command(
        "report",
        _report,
        "answer a question from the stored warehouse",
        warehouse_args,
        output_args,
    )
    report_cmd.add_argument("name", choices=REPORTS)

    query_cmd = add_command(
        "query", _query, "run a ready-made query on a data folder", output_args
    )
    query_cmd.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_cmd.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_argument_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardworks").setLevel(logging.INFO)
    spark = create_session()
    try:
        return options.run(spark, options)
    finally:
        spark.stop()
