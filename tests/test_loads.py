"""Tests for the data that full and incremental loads publish, reject and leave unchanged."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from saldomart.jobs import mart, refresh, staging, vendors
from saldomart.plans import schema
from saldomart.sources.datasets import GL_ENTRIES
from saldomart.storage.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.landing import make_run_pages, write_landing, write_table


def test_writes_one_file_per_month_regardless_of_input_file_count(
    spark, odd_company, tmp_path
):
    rows = pq.read_table(f"{odd_company}/gl_entries.parquet").to_pylist()
    for part in range(16):
        write_table(
            tmp_path / f"gl_entries.parquet/{part}.parquet",
            "gl_entries",
            rows[part::16],
        )
    staged_df = staging.stg_gl_ledger_entries(spark, str(tmp_path))
    months_df = staged_df.selectExpr("trunc(posting_date, 'month')").distinct()
    assert len(staged_df.inputFiles()) == months_df.count()


def test_refresh_overwrites_only_rows_within_window(spark, tmp_path):
    def make_entries(**posting_dates):
        return [
            {"document_no": document_no, "posting_date": day}
            for document_no, day in posting_dates.items()
        ]

    extract = make_entries(
        old="2025-01-01", before="2026-06-20", on="2026-06-21", ahead="2026-09-01"
    )
    pages = [
        *make_run_pages(
            date(2026, 7, 5),
            gl_entries=make_entries(new="2026-06-22", gone="2026-07-01", undated=""),
        ),
        *make_run_pages(
            date(2026, 7, 6),
            skip="vendor_master",
            gl_entries=make_entries(refused="2026-06-01"),
        ),
        *make_run_pages(
            date(2026, 7, 10), gl_entries=make_entries(backdated="2025-01-02")
        ),
    ]
    landing = write_landing(tmp_path, gl_entries=extract, service_pages=pages)
    target = tmp_path / "out"
    expected = [("old",), ("before",), ("new",), ("undated",), ("backdated",)]
    for _ in range(2):
        refreshed_df = refresh.refresh_gl_window(spark, landing, str(target))
        assert_same_rows(refreshed_df.select("document_no"), expected)

    warehouse = Warehouse(spark, str(target))
    assert warehouse.newest_number() == 2
    unchanged_files = warehouse.release(1).read(GL_ENTRIES.table, {202501}).inputFiles()
    assert set(unchanged_files) < set(refreshed_df.inputFiles())


def test_runs_older_than_the_extract_are_not_applied(spark, tmp_path):
    extract = [{"posting_date": "2026-07-20"}]
    landing = write_landing(
        tmp_path, gl_entries=extract, service_pages=make_run_pages(date(2026, 7, 5))
    )
    target = Warehouse(spark).root
    staging.stg_gl_ledger_entries(
        spark, landing, target, extract_date=date(2026, 7, 31)
    )
    assert refresh.refresh_gl_window(spark, landing, target).count() == 1


def test_logs_gap_between_runs(spark, tmp_path, caplog):
    pages = make_run_pages(date(2026, 7, 5)) + make_run_pages(date(2026, 8, 5))
    refresh.refresh_gl_window(spark, write_landing(tmp_path, service_pages=pages))
    assert "between 2026-07-05 and 2026-07-22" in caplog.text


def test_upsert_preserves_surrogate_keys_and_is_idempotent(spark, tmp_path):
    master_rows = [
        {"no_": "V1", "name": "Old", "post_code": "1"},
        {"no_": "V2", "name": "Absent"},
    ]
    updates = [
        {"No": "V1", "Name": "New", "Post Code": " "},
        {"No": "V0", "Name": "Added"},
    ]
    run_date = date(2026, 7, 5)
    landing = write_landing(
        tmp_path,
        vendor_master=master_rows,
        service_pages=make_run_pages(run_date, vendor_master=updates),
    )
    target = str(tmp_path / "out")
    original_ids = dict(
        mart.dim_vendor(spark, landing, target)
        .select("vendor_no", "vendor_id")
        .collect()
    )

    merged_df = vendors.upsert_vendor_dimension(spark, landing, target)
    assert (
        original_ids.items()
        < dict(merged_df.select("vendor_no", "vendor_id").collect()).items()
    )
    assert_same_rows(
        merged_df.select("vendor_name", "post_code", "last_run_date", "is_new"),
        [
            ("New", "1", run_date, False),
            ("Absent", None, None, False),
            ("Added", None, run_date, True),
        ],
    )
    assert_same_rows(vendors.upsert_vendor_dimension(spark, landing, target), merged_df)
