"""Simulate a failed load and a restart to test recovery on a warehouse's storage."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import money
from saldomart.jobs.load import LoadSettings, Mode, run_load
from saldomart.plans.books import PublishedBooks
from saldomart.plans.views import PLAN_ACTUAL_VIEW
from saldomart.storage.warehouse import Warehouse


class _SimulatedFailure(Exception):
    """Raised to abort the load during the recovery test."""


def etl_restart_after_stop(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Abort and restart an incremental load, returning the published totals after each step.

    The load is aborted during the mart build. Monthly plan and actual totals for the
    ``after_stop`` phase still match the preceding full load, while those for ``after_restart``
    match an uninterrupted load.
    """
    warehouse = Warehouse(spark, target)
    run_load(spark, LoadSettings(source, warehouse.root))

    incremental_settings = LoadSettings(source, warehouse.root, Mode.INCREMENTAL)
    with suppress(_SimulatedFailure):
        run_load(spark, incremental_settings, on_written=_simulate_failure)
    after_stop_df = _get_published_totals(warehouse, "after_stop")

    run_load(spark, incremental_settings)
    return after_stop_df.unionByName(_get_published_totals(warehouse, "after_restart"))


def _simulate_failure(table: str) -> None:
    raise _SimulatedFailure(table)


def _get_published_totals(warehouse: Warehouse, phase: str) -> DataFrame:
    """Return monthly totals for the current release; later loads never modify its files."""
    plan_actual_df = PLAN_ACTUAL_VIEW.plan(PublishedBooks(warehouse.current()))
    return plan_actual_df.groupBy(
        F.lit(phase).alias("phase"), "analysis_year", "analysis_month"
    ).agg(
        F.count("*").alias("line_count"),
        money.sum_amount("actual_amount").alias("actual_amount"),
        money.sum_amount("plan_amount").alias("plan_amount"),
    )
