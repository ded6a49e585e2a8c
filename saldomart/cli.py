"""Command-line interface: ``python -m saldomart <command>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from saldomart.catalog import JOBS, LIVE_TABLES
from saldomart.defaults import CATALOG_SCHEMA, WINDOW_DAYS
from saldomart.installation import START_DATE_SETTING
from saldomart.jobs import revisions, sharing, staging, upkeep
from saldomart.jobs.load import LoadSettings, Mode, publish_views, run_load
from saldomart.plans.control_totals import published_objects
from saldomart.plans.schema import MART_TABLES
from saldomart.session import session_builder
from saldomart.sources.datasets import DATASETS, PNL_LAYOUT
from saldomart.sources.landing import Landing
from saldomart.storage.warehouse import Warehouse
from saldomart.streaming.runner import TriggerConfig

EXIT_BAD_INPUT = 2
EXIT_RUN_REFUSED = 3

# Parsers for job arguments whose type cannot be inferred from a default; the fallback is str.
_ARGUMENT_PARSERS = {"year": int, "month": int}
_ARGUMENT_PARSERS |= dict.fromkeys(
    ["today", "start_date", "extract_date"], date.fromisoformat
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("saldomart").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (ValueError, LookupError, FileNotFoundError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="saldomart", description="Ledger warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)

    load = add_command("load", _load)
    load.add_argument("source", help="landing folder")
    load.add_argument("target", help="warehouse folder")
    load.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.FULL)
    load.add_argument(
        "--start-date", type=date.fromisoformat, help="first posting day to load"
    )
    load.add_argument(
        "--setup", action="store_true", help="first publish all tables empty"
    )
    load.add_argument(
        "--row-cap", type=int, help="load only the first rows of each service"
    )
    load.add_argument(
        "--today", type=date.fromisoformat, help="day of the extract or last run"
    )
    load.add_argument("--window-days", type=int, default=WINDOW_DAYS)

    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("source", help="landing or warehouse folder")
    run.add_argument(
        "arguments", nargs="*", metavar="name=value", help="repeat a name for a list"
    )
    run.add_argument(
        "--start-date", type=date.fromisoformat, help="for a landing folder"
    )

    sql = add_command("sql", _sql)
    sql.add_argument("warehouse")
    sql.add_argument("statement")

    stage = add_command("stage", _stage)
    stage.add_argument("source", help="landing folder")
    stage.add_argument(
        "target", nargs="?", help="warehouse folder; without it, a temporary one"
    )

    restate = add_command("restate", _restate)
    restate.add_argument("source", help="folder with the revised pnl_layout")
    restate.add_argument("warehouse")

    for query in (run, sql, stage, restate):
        query.add_argument(
            "--output", help="new folder for all rows; without it, some are shown"
        )
        query.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        query.add_argument("--show", type=int, default=40, metavar="ROWS")
    stage.set_defaults(show=sum(len(dataset.fields) for dataset in DATASETS))

    share = add_command("share", _share)
    share.add_argument("warehouse")
    share.add_argument("schema", nargs="?", default=CATALOG_SCHEMA)

    compact = add_command("compact", _compact)
    compact.add_argument("warehouse")
    compact.add_argument("tables", nargs="+")

    unused = add_command("unused", _unused)
    unused.add_argument("warehouse")
    unused.add_argument("--keep-releases", type=int, default=10)
    return parser


def _list(options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")


def _load(options: argparse.Namespace) -> int:
    """Refresh staging, rebuild the mart and show the control totals."""
    settings = LoadSettings(
        **{key: value for key, value in vars(options).items() if key != "command"}
    )
    result = run_load(_get_spark_session(), settings)
    totals_df = published_objects(result.release).orderBy("layer", "object_name")
    totals_df.show(len(result.release.tables) * 2, truncate=False)
    complete = result.runs.complete
    rejected = result.runs.refused
    return (
        EXIT_RUN_REFUSED
        if rejected and rejected[-1] > max(complete, default=date.min)
        else 0
    )


def _run(options: argparse.Namespace) -> None:
    """Run a report, audit, analysis, model, stream or single load step."""
    job = JOBS[options.job]
    job_kwargs = parse_job_arguments(job, options.arguments)
    if options.start_date:
        _get_spark_session().conf.set(
            START_DATE_SETTING, options.start_date.isoformat()
        )
    try:
        result_df = job(_get_spark_session(), options.source, **job_kwargs)
    except TypeError as error:
        # Reports forward their filters, so argument names cannot be validated from the signature.
        if "unexpected keyword argument" not in str(error):
            raise
        raise ValueError(error) from error
    _output_result(result_df, options)


def _sql(options: argparse.Namespace) -> None:
    """Query a warehouse's tables and reporting views by name."""
    release = Warehouse(_get_spark_session(), options.warehouse).current()
    if not release.tables:
        raise LookupError(f"Nothing is published in {options.warehouse}.")
    for name in release.tables:
        df = (
            LIVE_TABLES[name].read(release)
            if name in LIVE_TABLES
            else release.read(name)
        )
        df.createOrReplaceTempView(name)
    if all(table.name in release.tables for table in MART_TABLES):
        publish_views(release)
    _output_result(release.spark.sql(options.statement), options)


def _stage(options: argparse.Namespace) -> None:
    """Load staging only and show source field and value counts for each column."""
    landing = Landing(_get_spark_session(), options.source)
    warehouse = Warehouse(_get_spark_session(), options.target)
    profile_df = staging.stage_and_profile(landing, warehouse)
    _output_result(profile_df.orderBy("table_name", "column_name"), options)


def _restate(options: argparse.Namespace) -> None:
    """Apply a revised profit-and-loss layout to all history and show the reclassified amounts."""
    revised_layout_df = Landing(_get_spark_session(), options.source).staged(PNL_LAYOUT)
    restated_df = revisions.restate_layout(
        Warehouse(_get_spark_session(), options.warehouse), revised_layout_df
    )
    _output_result(restated_df.filter("moved_amount != 0"), options)


def _share(options: argparse.Namespace) -> None:
    """Register the mart tables and views in a catalog schema that later loads keep up to date."""
    sharing.share_mart(
        Warehouse(_get_spark_session(), options.warehouse), options.schema
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact tables that have accumulated small files from repeated appends."""
    upkeep.compact(Warehouse(_get_spark_session(), options.warehouse), options.tables)


def _unused(options: argparse.Namespace) -> None:
    """List the folders that no recent release references."""
    warehouse = Warehouse(_get_spark_session(), options.warehouse)
    for folder in upkeep.unused_folders(warehouse, options.keep_releases):
        print(folder)


def parse_job_arguments(job: Callable, raw_args: Sequence[str]) -> dict:
    """Parse ``name=value`` strings into job keyword arguments, inferring types from defaults."""
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    values_by_name: dict[str, list] = {}
    for raw_arg in raw_args:
        try:
            name, raw_value = raw_arg.split("=", 1)
            values_by_name.setdefault(name, []).append(
                _get_argument_parser(name, defaults.get(name))(raw_value)
            )
        except (ValueError, ArithmeticError) as error:
            raise ValueError(f"Cannot read the argument {raw_arg!r}.") from error
    return {
        name: (
            values
            if len(values) > 1 or isinstance(defaults.get(name), tuple)
            else values[0]
        )
        for name, values in values_by_name.items()
    }


def _get_argument_parser(name: str, default) -> Callable:
    if isinstance(default, tuple):
        return _get_argument_parser(name, default[0])
    if isinstance(default, date):
        return date.fromisoformat
    return (
        type(default)
        if isinstance(default, (int, Decimal, TriggerConfig))
        else _ARGUMENT_PARSERS.get(name, str)
    )


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output is None:
        df.show(options.show, truncate=False)
    elif options.format == "csv":
        df.write.csv(options.output, header=True, escape='"')
    else:
        df.write.parquet(options.output)


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()
