"""Track changes to vendor master data across extraction runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldomart.defaults import EXTRACT_DATE
from saldomart.jobs.mart import dim_vendor
from saldomart.jobs.refresh import get_last_run_date
from saldomart.operators.joins import upsert
from saldomart.operators.member_ids import assign_member_ids
from saldomart.operators.rows import union_all
from saldomart.plans.dimensions import deduplicate_master
from saldomart.plans.schema import DIM_VENDOR
from saldomart.sources.datasets import VENDORS
from saldomart.sources.landing import Landing
from saldomart.sources.runs import (
    classify_runs,
    filter_pages_by_run_date,
    extract_run_rows,
)
from saldomart.storage.scratch import checkpoint
from saldomart.storage.warehouse import Warehouse

TRACKED_COLUMNS = ("vendor_name", "post_code", "phone_no", "blocked")


def merge_vendor_run(dimension_df: DataFrame, run_df: DataFrame) -> DataFrame:
    """Upsert one run's staged vendor rows into the vendor dimension.

    Non-null incoming values overwrite stored ones, and existing vendors keep their ids.
    ``last_run_date`` is the latest run containing the vendor; ``is_new`` is true if a run added it.
    """
    updates_df = deduplicate_master(run_df, VENDORS).selectExpr(
        *VENDORS.columns, "run_date as last_run_date"
    )
    merged_df = upsert(_with_run_columns(dimension_df), updates_df, "vendor_no").fillna(
        {"is_new": True}
    )
    return assign_member_ids(merged_df, "vendor_no", "vendor_id")


def upsert_vendor_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each new complete run into the stored vendor dimension without rebuilding the mart.

    If the target has no vendor dimension, it is first built from the full extract.
    """
    pages = Landing(spark, source).service_pages()
    warehouse = Warehouse(spark, target)
    if DIM_VENDOR.name not in warehouse.current().tables:
        dim_vendor(spark, source, warehouse.root)
    watermark = get_last_run_date(warehouse.current(), DIM_VENDOR.name)
    run_dates = classify_runs(filter_pages_by_run_date(pages, watermark)).complete
    updates_df = checkpoint(extract_run_rows(pages, VENDORS, run_dates))
    for run_date in run_dates:
        draft = warehouse.draft()
        run_df = updates_df.filter(F.col("run_date") == run_date)
        draft.replace(
            DIM_VENDOR.name, merge_vendor_run(draft.read(DIM_VENDOR.name), run_df)
        )
        draft.marks[DIM_VENDOR.name] = run_date.isoformat()
        draft.publish()
    return _with_run_columns(warehouse.current().read(DIM_VENDOR.name))


def vendor_master_history(
    spark: SparkSession, source: str, extract_date: date = EXTRACT_DATE
) -> DataFrame:
    """Build the SCD Type 2 history of each vendor's name, post code, phone and blocked status.

    The full extract and each later complete run are snapshots. A version ends at the first snapshot
    in which the record is changed or missing; current versions have a null ``valid_to``.
    """
    landing = Landing(spark, source)
    pages = filter_pages_by_run_date(landing.service_pages(), extract_date)
    run_dates = classify_runs(pages).complete
    extract_df = landing.staged(VENDORS).withColumn("run_date", F.lit(extract_date))
    runs_df = extract_run_rows(pages, VENDORS, run_dates)
    snapshots_df = deduplicate_master(
        union_all([extract_df, runs_df]), VENDORS, within=["run_date"]
    )

    snapshot_dates = F.lit([extract_date, *run_dates])
    next_snapshot = F.get(
        snapshot_dates, F.array_position(snapshot_dates, F.col("run_date")).cast("int")
    )
    states_df = snapshots_df.select(
        "vendor_no",
        "run_date",
        next_snapshot.alias("until"),
        F.struct(*TRACKED_COLUMNS).alias("state"),
    )
    # Each vendor has at most one row per snapshot.
    vendor_window = Window.partitionBy("vendor_no").orderBy("run_date")
    is_contiguous = F.lag("until").over(vendor_window).eqNullSafe(F.col("run_date"))
    is_unchanged = F.lag("state").over(vendor_window).eqNullSafe(F.col("state"))
    versions_df = states_df.withColumn(
        "begins", ~(is_contiguous & is_unchanged)
    ).withColumn("version_no", F.count_if("begins").over(vendor_window).cast("int"))
    history_df = versions_df.groupBy("vendor_no", "version_no", "state").agg(
        F.min("run_date").alias("valid_from"),
        F.max_by("until", "run_date").alias("valid_to"),
    )
    return history_df.select(
        "vendor_no", "version_no", "valid_from", "valid_to", "state.*"
    )


def _with_run_columns(dimension_df: DataFrame) -> DataFrame:
    if "is_new" in dimension_df.columns:
        return dimension_df
    return dimension_df.selectExpr(
        "*", "date(null) as last_run_date", "false as is_new"
    )
