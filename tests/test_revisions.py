"""Test changes to the layout, budget and start date of a loaded warehouse."""

import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from saldomart import cli
from saldomart.plans.facts import build_fact
from saldomart.plans.schema import FACT_GL, FACT_VENDOR, MART_TABLES
from saldomart.sources.datasets import COST_PLAN, GL_ENTRIES, PNL_LAYOUT
from tests.comparing import assert_same_rows
from tests.landing import make_run_pages, write_landing

LAYOUT = [
    {"sachkonto": "4000", "level_0": "Operating", "level_1": "Travel"},
    {"sachkonto": "5000.0", "level_0": "Operating", "level_1": "IT"},
]
SHEETS = [
    "Level 1,Kreditor,Datum,Betrag\nTravel,V1,2027-01-05,10\nTravel,V1,2027-01-20,10\n"
    "Advice,V9,2027-02-01,7\n,,2027-03-01,1\nTravel,V1,2023-01-01,99",
    "Betrag,Datum,Kreditor,GuV Level 1\n0,2027-01-31,V1,Travel\n5,2025-03-01,V1,Travel",
    "Level 1,Kreditor,Datum,Betrag\nTravel,V1,2027-01-05,unknown",
]


@pytest.fixture(scope="module")
def small_company(tmp_path_factory):
    postings = [
        (1, "2024-12-31", "D1", "4000", "100"),
        (2, "2025-03-14", "D1", "4000", "20"),
        (3, "2025-03-15", "D1", "5000", "3"),
    ]
    columns = ("entry_no", "posting_date", "document_no", "g_l_account_no", "amount")
    invoice = {
        "entry_no": 9,
        "posting_date": "2024-12-31",
        "document_no": "D1",
        "vendor_no": "V1",
    }
    incremental_entries = [{"Entry_No": 4, "Posting_Date": "2026-07-01"}]
    return write_landing(
        tmp_path_factory.mktemp("small"),
        gl_entries=[dict(zip(columns, posting)) for posting in postings],
        vendor_ledger=[
            invoice | {"due_date": "2025-01-30", "open": "yes", "amount_lcy": "-123"}
        ],
        pnl_layout=LAYOUT,
        cost_plan=[
            {
                "level_1": "Travel",
                "kreditor": "V1",
                "datum": "2025-03-01",
                "betrag": "30",
            }
        ],
        plan_sheets=[
            {"file_id": file_id, "content": text} for file_id, text in enumerate(SHEETS)
        ],
        service_pages=make_run_pages(date(2026, 7, 5), gl_entries=incremental_entries),
    )


def test_staging_profile_reports_unmapped_target_columns(spark, tmp_path):
    landing = write_landing(tmp_path)
    output = str(tmp_path / "profile")
    columns = {
        "Number": ["C1", "c1", "C1", " "],
        "NO ": ["x"] * 4,
        "Phone No.": ["1", *[None] * 3],
    }
    pq.write_table(
        pa.table(columns | {"Firm": ["x"] * 4}), tmp_path / "customer_master.parquet"
    )
    assert cli.main(["stage", landing, "--output", output]) == 0
    profile_df = (
        spark.read.parquet(output)
        .filter("table_name = 'stg_customers'")
        .drop("table_name")
    )
    expected = [
        ("customer_no", 2, 3, 2),
        ("customer_name", 0, 0, 0),
        ("phone_no", 1, 1, 1),
    ]
    assert_same_rows(profile_df, expected)
