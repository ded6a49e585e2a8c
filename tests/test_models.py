"""Tests that the models are accurate on held-out entries and train without data leakage."""

import math
from datetime import date

import pandas as pd
import pytest

from saldomart.models.anomalies import posting_anomaly_scores
from saldomart.models.forecast import forecast_pnl_months
from saldomart.models.payment_risk import predict_unpaid_invoices
from saldomart.models.suggestions import suggest_cost_center, suggest_pnl_line
from tests.comparing import assert_same_rows
from tests.landing import write_landing

LAYOUT = [
    {"sachkonto": "40", "level_1": "IT"},
    {"sachkonto": "50", "level_1": "Travel"},
]


def write_landing_with_layout(landing_dir, columns, rows, table="gl_entries"):
    entries = [
        dict(zip(columns.split(), row), entry_no=n) for n, row in enumerate(rows, 1)
    ]
    return write_landing(landing_dir, pnl_layout=LAYOUT, **{table: entries})


def accuracy(df, label_col, prediction_col):
    return df.selectExpr(f"avg(int({label_col} = {prediction_col}))").first()[0]


def test_suggestions_are_accurate(spark, company):
    assert (
        accuracy(
            suggest_pnl_line(spark, company), "actual_level_1", "suggested_level_1"
        )
        >= 0.75
    )
    assert (
        accuracy(suggest_cost_center(spark, company), "actual_code", "suggested_code")
        >= 0.5
    )


def test_suggestions_are_trained_on_earlier_entries_only(spark, tmp_path):
    train_rows = [("2025-05-01", "40", "Server rent")] * 3 + [
        ("2025-05-01", "50", "flight 05/2025")
    ] * 2
    long_text = "unknown " * 2000 + "FLIGHT"
    test_rows = [("2026-01-01", "40", long_text)] * 9 + [("2026-01-01", "99", None)]
    excluded_rows = [("2026-01-01", "21000", "flight"), ("2026-01-01", None, "flight")]
    landing = write_landing_with_layout(
        tmp_path,
        "posting_date g_l_account_no description",
        train_rows + test_rows + excluded_rows,
    )
    suggestions_df = suggest_pnl_line(spark, landing).select(
        "actual_level_1", "suggested_level_1"
    )
    assert_same_rows(suggestions_df, [("IT", "Travel")] * 9 + [(None, "IT")])


def test_suggestion_is_null_without_training_labels(spark, tmp_path):
    columns = "posting_date g_l_account_no global_dimension_1_code"
    landing = write_landing_with_layout(
        tmp_path, columns, [("2025-01-01", "40", None), ("2026-01-01", "40", "A")]
    )
    assert_same_rows(suggest_cost_center(spark, landing), [(2, "A", None)])


def test_risk_scores_meet_minimum_auc(spark, data_dir):
    scores_df = predict_unpaid_invoices(spark, f"{data_dir}/sf0.1").where(
        "year(posting_date) = 2025"
    )
    scores_pdf = pd.DataFrame(scores_df.collect(), columns=scores_df.columns)
    num_unpaid = scores_pdf.still_open.sum()
    rank_sum = scores_pdf.risk_score.rank()[scores_pdf.still_open].sum()
    assert (rank_sum - num_unpaid * (num_unpaid + 1) / 2) / num_unpaid / (
        len(scores_pdf) - num_unpaid
    ) >= 0.6


def test_risk_scores_ignore_the_outcome_of_scored_invoices(spark, tmp_path):
    train_rows = [("2025-01-01", "late", "true"), ("2025-01-01", "prompt", "false")] * 4
    customers = ("late", "prompt", "new", None)
    test_rows = [("2025-07-01", customer, "true") for customer in customers]
    rows = [
        (*row, "Invoice")
        for row in train_rows + test_rows + [("2025-07-01", "late", None)]
    ]
    landing = write_landing_with_layout(
        tmp_path, "posting_date customer_no open document_type", rows, "customer_ledger"
    )
    scores_df = predict_unpaid_invoices(spark, landing).select(
        "customer_no", "risk_score"
    )
    assert_same_rows(
        scores_df, zip(customers, ((4 + 4) / (4 + 8), (0 + 4) / (4 + 8), 0.5, 0.5))
    )


def test_forecast_outperforms_prior_year_baseline(spark, data_dir):
    rows = forecast_pnl_months(spark, f"{data_dir}/sf0.1").collect()
    forecast_error = sum(
        abs(row.forecast_amount - float(row.actual_amount)) for row in rows
    )
    assert forecast_error <= 0.9 * float(
        sum(abs(row.prior_year_amount - row.actual_amount) for row in rows)
    )


def test_forecast_fits_trend_and_seasonality_ignoring_outliers_and_future_entries(
    spark, tmp_path
):
    def compute_cost(month):
        return (100 + 2 * month) * (1 + 0.3 * math.cos(month * math.tau / 12))

    def make_date(month):
        return str(date(2024 + month // 12, month % 12 + 1, 15))

    rows = [
        (make_date(month), "40", f"{compute_cost(month):.2f}")
        for month in range(24)
        for _ in range(40)
    ]
    rows += [
        (make_date(12), "40", "9000000"),
        (make_date(24), "40", "5000000"),
        (make_date(23), "50", None),
    ]
    landing = write_landing_with_layout(
        tmp_path, "posting_date g_l_account_no amount", rows
    )
    forecasts = [
        row.forecast_amount
        for row in sorted(forecast_pnl_months(spark, landing).collect())
    ]
    assert forecasts == pytest.approx(
        [-40 * compute_cost(month) for month in (24, 25, 26)] + [0] * 3, rel=0.06
    )


def test_anomalous_entries_rank_first(spark, tmp_path):
    normal_rows = [("40", "ann", str(90 + n)) for n in range(30)] + [
        ("50", "bo", "9000")
    ] * 20
    anomalous_rows = [("40", "ann", "9000"), ("40", "bo", "100")]
    rows = [
        ("2025-01-01", *row)
        for row in [*anomalous_rows, *normal_rows, (None, None, None)]
    ]
    landing = write_landing_with_layout(
        tmp_path, "posting_date g_l_account_no user_id amount", rows
    )
    ranked = posting_anomaly_scores(spark, landing).orderBy("anomaly_rank").collect()
    assert [row.anomaly_rank for row in ranked] == list(range(1, len(rows) + 1))
    assert [
        (row.source_entry_no, row.main_reason)
        for row in ranked
        if row.anomaly_score > 0
    ] == [
        (1, "amount_for_account"),
        (2, "account_for_clerk"),
    ]
