"""Coding suggestions for ledger entries, based on historical postings.

Both jobs train on entries posted before ``cutoff`` and predict for those posted on or after it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.models.rule_voting import RuleVoting
from saldomart.plans.books import open_books
from saldomart.storage.scratch import checkpoint

TRAINING_CUTOFF = date(2026, 1, 1)

_BALANCE_SHEET_ACCOUNT_PATTERN = "^[12]"
_COST_CENTER_FEATURES = (
    "user_id",
    "vendor_no",
    "customer_no",
    "project_no",
    "gl_account_no",
)


def suggest_pnl_line(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each entry's profit-and-loss group from its description, alongside the actual group.

    This classifies entries on unmapped accounts, and a mismatch may indicate an incorrect posting.
    """
    books = open_books(spark, source)
    entries = books.with_path(books.gl_entries()).select(
        "source_entry_no",
        "gl_account_no",
        F.col("pnl_level_1").alias("actual_level_1"),
        _distinct_tokens("description").alias("features"),
        "posting_date",
    )
    prediction_filter = ~F.col("gl_account_no").rlike(_BALANCE_SHEET_ACCOUNT_PATTERN)
    return _train_and_predict(
        entries, "actual_level_1", "suggested_level_1", cutoff, prediction_filter
    )


def suggest_cost_center(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each entry's cost center from its clerk, parties, project and account."""
    books = open_books(spark, source, use_mart=False)
    features = [
        F.concat(F.lit(f"{column}="), column) for column in _COST_CENTER_FEATURES
    ]
    entries = books.with_members(books.pnl_entries()).select(
        "source_entry_no",
        F.col("global_dimension_1_code").alias("actual_code"),
        F.array_compact(F.array(*features)).alias("features"),
        "posting_date",
    )
    return _train_and_predict(
        entries, "actual_code", "suggested_code", cutoff, F.lit(True)
    )


def _train_and_predict(
    entries: DataFrame,
    label_col: str,
    prediction_col: str,
    cutoff: date,
    prediction_filter: Column,
) -> DataFrame:
    before_cutoff = F.col("posting_date") < cutoff
    df = checkpoint(
        entries.filter(
            F.when(before_cutoff, F.col(label_col).isNotNull()).otherwise(
                prediction_filter
            )
        )
    )
    model = RuleVoting.fit(
        df.filter(before_cutoff).select(F.col(label_col).alias("label"), "features")
    )
    return model.predict(df.filter(~before_cutoff).drop("posting_date"), prediction_col)


def _distinct_tokens(text_col: str) -> Column:
    """Tokenize a text column into distinct lowercase words."""
    lowercased = F.lower(F.coalesce(text_col, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(lowercased, F.lit(r"\p{L}+"), 0))
