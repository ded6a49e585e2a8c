"""Test report filters, arguments and results that can only be checked against bounds."""

from datetime import date
from decimal import Decimal

import pytest

from saldomart.analysis.estimates import (
    approx_distinct_activity,
    approx_invoice_quantiles,
)
from saldomart.analysis.payments import fifo_payment_matching
from saldomart.analysis.sampling import audit_sample
from saldomart.installation import START_DATE_SETTING
from saldomart.reports import budget, controlling, open_items, pnl
from saldomart.reports.flat_views import v_customer_ledger_entries, v_plan_actual_vendor
from tests.comparing import assert_same_rows
from tests.landing import write_landing


@pytest.fixture(scope="module")
def firm(tmp_path_factory):
    """Write three purchases, one sale and a budget: a dataset small enough to check by hand."""

    def make_records(columns, *values):
        return [
            dict(zip(columns.split(), row), entry_no=n)
            for n, row in enumerate(values, 1)
        ]

    return write_landing(
        tmp_path_factory.mktemp("firm"),
        pnl_layout=make_records(
            "sachkonto level_00 level_0 level_1",
            ("30", "EBITDA", "A. Revenue", "Sales"),
            ("60", "EBITDA", "D. Operating costs", "IT"),
        ),
        gl_entries=make_records(
            "posting_date document_no g_l_account_no amount",
            ("2025-12-01", "B1", "60", "10"),
            ("2026-01-05", "B2", "60", "801"),
            ("2026-02-05", "B3", "60", "40"),
            ("2026-02-06", "S1", "30", "-1000"),
        ),
        vendor_ledger=make_records(
            "posting_date document_no vendor_no global_dimension_2_code open due_date",
            ("2025-12-01", "B1", "V1", None, "false", "2025-12-31"),
            ("2026-01-05", "B2", "V1", "P1", "true", "2026-02-04"),
            ("2026-02-05", "B3", "V2", None, None, None),
        ),
        customer_ledger=make_records(
            "posting_date document_no customer_no", ("2026-02-06", "S1", "C1")
        ),
        cost_plan=make_records(
            "datum level_1 kreditor betrag",
            ("2026-01", "IT", "V1", "800"),
            ("2026-03", "IT", "V1", "70"),
            ("2026-04", "IT", None, "0"),
        ),
    )


def test_plan_vs_actual_variance_and_status(spark, firm):
    df = v_plan_actual_vendor(spark, firm).filter("analysis_year = 2026")
    assert_same_rows(
        df.select(
            "analysis_month_name", "vendor_no", "variance_percent", "comparison_status"
        ),
        [
            ("Januar", "V1", Decimal("0.13"), "Plan and actual"),
            ("Februar", "V2", None, "Actual without plan"),
            ("März", "V1", -100, "Plan without actual"),
            ("April", None, None, "No values"),
        ],
    )


@pytest.mark.parametrize(
    ("filters", "result"),
    [
        ({"year": 2026, "month": 2}, 960),
        ({"customer": "C1"}, 1000),
        ({"vendor": ["V1", "V2"], "year": 2026}, -841),
        ({"project": "P1"}, -801),
    ],
)
def test_profit_and_loss_filters(spark, firm, filters, result):
    assert (
        sum(row.year_total for row in pnl.pnl_matrix(spark, firm, **filters).collect())
        == result
    )


def test_budget_page_filters(spark, firm):
    df = budget.plan_actual_page(
        spark, firm, year=2026, month=[1, 2], vendor="V1", pnl_line="IT"
    )
    assert_same_rows(df.select("actual_amount", "plan_amount"), [(801, 800)])


@pytest.mark.parametrize(
    ("closed", "expected"), [(0, (870, None)), (1, (871, 1)), (12, (801, 1))]
)
def test_outlook_by_closed_months(spark, firm, closed, expected):
    outlook_df = budget.plan_actual_outlook(spark, firm, 2026, closed).filter(
        "vendor_no = 'V1'"
    )
    assert_same_rows(outlook_df.select("outlook", "first_overrun_month"), [expected])


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({"status": None, "vendor": "V1"}, [("B1", 1, 32), ("B2", 2, 0)]),
        ({"status": ["Closed", "Unknown"], "year": 2026}, [("B3", 1, None)]),
        ({"project": "P1"}, [("B2", 1, 0)]),
    ],
)
def test_open_item_filters(spark, firm, filters, expected):
    items_df = open_items.open_items_list(spark, firm, date(2026, 2, 1), **filters)
    assert_same_rows(
        items_df.select("document_no", "list_position", "days_overdue"), expected
    )


def test_payments_settle_the_oldest_charge_first(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    amounts = ["-30", "100", "50", "0", "-70", None, "-60", "25"]
    ledger = [
        {
            "entry_no": n,
            "customer_no": "C1",
            "posting_date": f"2025-01-0{n}",
            "amount_lcy": amount,
        }
        for n, amount in enumerate(amounts, 1)
    ]
    matches_df = fifo_payment_matching(
        spark, write_landing(tmp_path, customer_ledger=ledger)
    )
    assert_same_rows(
        matches_df.drop("customer_no"),
        [(2, 1, 30, -1), (2, 5, 70, 3), (3, 7, 50, 4), (8, 7, 10, -1)],
    )


def test_audit_sample_with_custom_interval(spark, firm):
    sample_df = audit_sample(spark, firm, Decimal("405.50"))
    assert_same_rows(
        sample_df.select("document_no", "hit_count"), [("B2", 2), ("S1", 2)]
    )
    with pytest.raises(ValueError, match="positive"):
        audit_sample(spark, firm, Decimal(0))


def test_draft_budget_vs_current_plan(spark, tmp_path):
    sheets = [
        "Level 1,Kreditor,Datum,Betrag\nIT,V1,2027-01,60\nIT,V1,2028-01,9\n,,2027-05,5\n",
        "amount,plan_date,vendor_no,pnl_level_1\n50,1/2/2027,V1,IT\nn/a,2027-01,V1,IT\n",
    ]
    plan = [("V1", "2026-03", "100"), ("V1", "2025-03", "7"), ("V2", "2026-12", "30")]
    landing = write_landing(
        tmp_path,
        plan_sheets=[{"file_id": n, "content": text} for n, text in enumerate(sheets)],
        cost_plan=[
            dict(zip(("kreditor", "datum", "betrag"), row), level_1="IT")
            for row in plan
        ],
    )
    assert_same_rows(
        budget.draft_budget_changes(spark, landing),
        [
            ("V1", "IT", 100, 110, 10, 10, "Overlapping drafts", 2, 1),
            ("V2", "IT", 30, None, None, None, "No draft", 0, 0),
            (None, None, 0, 5, 5, None, "Drafted", 1, 0),
        ],
    )


@pytest.fixture(scope="module")
def quarter(tmp_path_factory):
    """Write January and March postings for revenue, personnel, operating costs and interest."""
    levels_by_account = {
        "30": ("EBITDA", "A. Revenue"),
        "50": ("EBITDA", "C. Personnel costs"),
        "60": ("EBITDA", "D. Operating costs"),
        "70": ("Below EBITDA", "F. Interest"),
    }
    postings = [
        (1, "30", -1000),
        (1, "50", 400),
        (1, "60", 150),
        (1, "60", -50),
        (1, "70", 30),
    ]
    postings += [(3, "50", 300)]
    return write_landing(
        tmp_path_factory.mktemp("quarter"),
        pnl_layout=[
            {"sachkonto": account, "level_00": level_00, "level_0": level_0}
            for account, (level_00, level_0) in levels_by_account.items()
        ],
        gl_entries=[
            {
                "entry_no": entry_no,
                "posting_date": f"2026-0{month}-15",
                "g_l_account_no": account,
                "amount": str(amount),
            }
            for entry_no, (month, account, amount) in enumerate(postings)
        ],
    )


def test_ebitda_matches_expected_values(spark, quarter):
    assert_same_rows(
        pnl.kpi_ebitda(spark, quarter),
        [
            ("2026-01", 1000, 500, 0.5, 1000, 500, 0.5),
            ("2026-03", 0, -300, None, 1000, 200, 0.2),
        ],
    )


def test_cost_ratios_match_expected_values(spark, quarter):
    assert_same_rows(
        pnl.kpi_cost_ratios(spark, quarter),
        [
            ("2026-01", 1000, 0, -400, -100, 0.0, 0.4, 0.1),
            ("2026-03", 0, 0, -300, 0, None, None, None),
            ("2026", 1000, 0, -700, -100, 0.0, 0.7, 0.1),
        ],
    )


def test_trial_balance_matches_expected_values(spark, quarter):
    assert_same_rows(
        controlling.trial_balance(spark, quarter).filter(
            "gl_account_no in ('50', '60')"
        ),
        [
            ("50", "2026-01", 0, 400, 0, 400),
            ("50", "2026-02", 400, 0, 0, 400),
            ("50", "2026-03", 400, 300, 0, 700),
            ("60", "2026-01", 0, 150, 50, 100),
            ("60", "2026-02", 100, 0, 0, 100),
            ("60", "2026-03", 100, 0, 0, 100),
        ],
    )


def test_aging_bucket_boundaries(spark, tmp_path):
    due_dates = [
        "06-30",
        "06-29",
        "05-31",
        "05-30",
        "05-01",
        "04-30",
        "04-01",
        "03-31",
        "never",
    ]
    item = {"vendor_no": "V1", "posting_date": "2026-01-01", "open": "true"}
    items = [
        {
            **item,
            "entry_no": n,
            "due_date": f"2026-{day}",
            "remaining_amt_lcy": str(-(2**n)),
        }
        for n, day in enumerate(due_dates)
    ]
    items.append({**items[0], "entry_no": 99, "open": "false"})
    aging_df = open_items.open_items_aging(
        spark, write_landing(tmp_path, vendor_ledger=items)
    )
    assert_same_rows(
        aging_df, [("vendor", "V1", 9, -1, -6, -24, -96, -128, -256, -511)]
    )


def test_report_on_landing_directory_uses_configured_start_date(
    spark, quarter, configure
):
    configure({START_DATE_SETTING: "2026-02-01"})
    assert_same_rows(
        pnl.kpi_ebitda(spark, quarter).select("year_month"), [("2026-03",)]
    )


def test_view_load_timestamp_is_stable_across_reads(spark, firm):
    v_customer_ledger_entries(spark, firm)
    query = "select loaded_at from v_customer_ledger_entries"
    assert spark.sql(query).collect() == spark.sql(query).collect() != []
