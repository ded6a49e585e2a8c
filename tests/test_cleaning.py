"""Tests for parsing raw strings into typed values. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldomart.functions import calendar, cleaning, money
from saldomart.functions.names import normalize_name, normalized_name
from saldomart.operators.rows import create_literal_df
from saldomart.sources.conform import conform_table
from saldomart.sources.datasets import COST_PLAN, GL_ENTRIES, PROJECTS


def assert_cleans(spark, clean_fn, cases):
    raw_df = create_literal_df(spark, ["raw"], [(raw,) for raw in cases])
    assert dict(raw_df.select("raw", clean_fn(F.col("raw"))).collect()) == cases


def test_clean_text_trims_only_outer_whitespace(spark):
    long_text = "x" + " " * 50_000 + "y"
    cases = {
        " a  B\t\n": "a  B",
        cleaning.WHITE_SPACE: None,
        "": None,
        None: None,
        f"{long_text} ": long_text,
    }
    assert_cleans(
        spark, cleaning.clean_text, cases | {"\xa0😀\N{IDEOGRAPHIC SPACE}": "😀"}
    )


def test_whitespace_constant_matches_regex_whitespace_class(spark):
    characters_df = create_literal_df(
        spark, ["raw"], [(chr(code),) for code in range(0x3100)]
    )
    matches = characters_df.filter(F.col("raw").rlike(r"\p{IsWhite_Space}")).collect()
    assert {row.raw for row in matches} == set(cleaning.WHITE_SPACE)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_amounts(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "-12.50": "-12.50",
        "+3": "3",
        ".5": "0.5",
        "7.": "7",
        "\xa012\n": "12",
        "1250e-2": "12.50",
        "1E3": "1000",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999": "1.00",
        "9999999999999999.99": "9999999999999999.99",
        "0" * 60 + "1": "1",
        "1e-999999999": "0",
        "0e50": "0",
    }
    invalid = [
        "12,50",
        "1 000",
        "1_000",
        "0x1F",
        "12.50 EUR",
        "NaN",
        "inf",
        "1d",
        "١٢",
        ".",
        "e3",
    ]
    invalid += ["", None, "1e16", "9999999999999999.995", "1e999999999999"]
    cases = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_cleans(spark, cleaning.clean_amount, cases)


def test_integers_are_truncated_toward_zero(spark):
    cases = {
        "2026.0": 2026,
        "12.9": 12,
        "-12.9": -12,
        "1e2": 100,
        "last": None,
        "1e19": None,
    }
    assert_cleans(
        spark,
        cleaning.clean_integer,
        cases | {str(2**63 - 1): 2**63 - 1, str(2**63): None},
    )
    assert_cleans(
        spark, lambda raw: cleaning.clean_integer(raw, "int"), {"3e9": None, "7": 7}
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_parses_dates(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    valid = {
        "2026-01-31": "2026-01-31",
        "\t2026-01-31\r\n": "2026-01-31",
        "2026-01-31T23:30:00-08:00": "2026-01-31",
        "2026-01-31 any\nthing": "2026-01-31",
        "20260131": "2026-01-31",
        "2026-02 ": "2026-02-01",
        "01.02.2026": "2026-01-02",
        "31.12.2025": "2025-12-31",
        "13/02/2024": "2024-02-13",
        "2/29/2024": "2024-02-29",
    }
    invalid = [
        "0001-01-01",
        "9999-12-31",
        "2026-13-01",
        "2025-02-29",
        "2026-1-5",
        "13.13.2026",
    ]
    invalid += [
        "0.5.2026",
        "1.2.26",
        "2026",
        "2026-02 x",
        "2026-01-31x",
        "45000",
        "tbd",
        "",
        None,
    ]
    cases = {raw: date.fromisoformat(iso_date) for raw, iso_date in valid.items()}
    assert_cleans(spark, cleaning.clean_date, cases | dict.fromkeys(invalid))


def test_clean_date_accepts_only_years_1678_to_2261(spark):
    cases = {
        f"{year:04d}-03-01": date(year, 3, 1) if 1678 <= year <= 2261 else None
        for year in range(1, 3000)
    }
    assert_cleans(spark, cleaning.clean_date, cases)


def test_parses_flags_and_options(spark):
    cases = dict.fromkeys(["true", " TRUE ", "1", "Yes", "Ja", "y"], True)
    cases |= dict.fromkeys(["false", "1.0", "Nein", "on"], False) | dict.fromkeys(
        [" ", None]
    )
    assert_cleans(spark, cleaning.clean_flag, cases)
    assert_cleans(
        spark,
        cleaning.clean_option,
        {"All": True, "False": True, " ": False, None: False},
    )


def test_name_normalization_matches_between_python_and_spark(spark):
    cases = {
        " G/L Account No. ": "g_l_account_no_",
        "@odata.etag": "odata_etag",
        "entry-no\xa0": "entry_no",
    }
    assert {name: normalize_name(name) for name in cases} == cases
    assert_cleans(spark, normalized_name, cases)


def test_month_name_of_null_date_is_null(spark):
    assert_cleans(spark, calendar.month_name, {date(2026, 3, 9): "März", None: None})


def test_variance_percent_is_exact(spark):
    cases = {
        "1 800": "0.13",
        "-1 800": "-0.13",
        "1 -800": "0.13",
        "-2 3": "-66.67",
        "124999.99 100000000": "0.12",
        "9999999999999999.99 0.01": "99999999999999999900",
    }

    def compute_percent(raw):
        variance, plan = (F.split(raw, " ")[i].cast(money.TOTAL_TYPE) for i in (0, 1))
        return money.variance_percent(variance, plan)

    assert_cleans(
        spark,
        compute_percent,
        {raw: Decimal(value) for raw, value in cases.items()} | {"5 0": None},
    )


def test_conforms_table_to_schema_by_column_name(spark):
    columns = [
        "Entry No",
        "G/L Account No",
        "Amount",
        "Posting.Date",
        "Reversed",
        "Surplus",
    ]
    raw_df = create_literal_df(
        spark, columns, [(7.0, 4000, float("nan"), date(2025, 1, 2), True, "x")]
    )
    conformed_df = conform_table(raw_df, GL_ENTRIES)
    assert dict(conformed_df.dtypes) == GL_ENTRIES.columns
    non_null_values = {
        name: value
        for name, value in conformed_df.first().asDict().items()
        if value is not None
    }
    assert non_null_values == {
        "entry_no": 7,
        "gl_account_no": "4000",
        "posting_date": date(2025, 1, 2),
        "reversed": True,
    }


def test_column_aliases_coalesce_to_first_non_null_even_if_blank(spark):
    alias_values = [("", "b"), (None, "b"), ("a", "b")]
    raw_df = create_literal_df(
        spark, ["Person Responsible", "Project Manager"], alias_values
    )
    conformed_rows = conform_table(raw_df, PROJECTS).collect()
    assert [row.project_manager_resource_no for row in conformed_rows] == [
        None,
        "b",
        "a",
    ]


def test_plan_year_and_month_are_derived_from_date(spark):
    raw_df = create_literal_df(
        spark, ["Datum", "Jahr", "plan_month"], [("01.02.2026", "1999", "7")]
    )
    row = conform_table(raw_df, COST_PLAN).first()
    assert (row.plan_year, row.plan_month) == (2026, 1)
