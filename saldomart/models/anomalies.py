"""Anomaly scores for ledger entries, relative to their account, business partner or clerk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldomart.operators.joins import hot_codes, lookup, salted_lookup
from saldomart.operators.ordering import with_row_number
from saldomart.operators.rows import as_list
from saldomart.plans.books import open_books
from saldomart.session import run_concurrently
from saldomart.storage.scratch import checkpoint, materialize

# Feature name -> column to group amounts by.
AMOUNT_FEATURES = {"amount_for_account": "gl_account_no", "amount_for_party": "party"}
# Feature name -> (grouping column, category column).
CATEGORICAL_FEATURES = {
    "account_for_party": ("party", "gl_account_no"),
    "account_for_clerk": ("user_id", "gl_account_no"),
    "journal_for_account": ("gl_account_no", "source_code"),
}

# Events that occur at least once in 2^4 entries do not contribute to the score.
_BASELINE_SURPRISAL_BITS = 4
# Standard deviation floor: groups with constant amounts still tolerate about this relative change.
_MIN_STDDEV = 0.25
# Surprisal, in bits, of a log amount above the mean of a normal distribution.
_AMOUNT_SURPRISAL_SQL = "pow(greatest(size - mean, 0) / spread, 2) / 2 / ln(2)"

_OUTPUT_COLUMNS = (
    "source_entry_no",
    "posting_date",
    "document_no",
    "gl_account_no",
    "vendor_no",
    "customer_no",
    "user_id",
    "amount",
)


def posting_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the anomaly score, rank and ``main_reason`` for every general ledger entry.

    Each feature adds its surprisal above a baseline: one point per halving of the probability of
    an amount that large or a category that rare. Groups with little history cannot score highly.
    """
    books = open_books(spark, source, use_mart=False)
    entries = materialize(
        books.with_members(books.gl_entries()).selectExpr(
            *_OUTPUT_COLUMNS,
            "source_code",
            "coalesce('vendor ' || vendor_no, 'customer ' || customer_no) as party",
            "log1p(abs(amount)) as size",
        )
    )
    stats_tasks = [
        partial(_compute_log_amount_stats, entries, group_col)
        for group_col in AMOUNT_FEATURES.values()
    ]
    stats_tasks += [
        partial(_compute_category_surprisal, entries, *key)
        for key in CATEGORICAL_FEATURES.values()
    ]
    feature_keys = AMOUNT_FEATURES | CATEGORICAL_FEATURES

    hot_keys = hot_codes(
        entries.select(*{group_col for group_col, _ in CATEGORICAL_FEATURES.values()})
    )
    scored = entries
    feature_stats = dict(zip(feature_keys, run_concurrently(spark, stats_tasks)))
    # Ranking evaluates everything after the last shuffle twice, once for range sampling. Party
    # statistics can exceed the broadcast threshold and need a shuffle, so join them last.
    for feature, key in sorted(
        feature_keys.items(), key=lambda item: "party" in as_list(item[1])
    ):
        surprisal_sql = (
            "bits" if feature in CATEGORICAL_FEATURES else _AMOUNT_SURPRISAL_SQL
        )
        group_col, score_sql = as_list(key)[0], _rounded_score_sql(
            f"{surprisal_sql} - {_BASELINE_SURPRISAL_BITS}"
        )
        joined = salted_lookup(
            scored, feature_stats[feature], key, "source_entry_no", hot_keys[group_col]
        )
        scored = joined.selectExpr(*scored.columns, f"{score_sql} as {feature}")

    score_structs = ", ".join(
        f"struct({feature} as points, '{feature}' as habit)" for feature in feature_keys
    )
    total_scores = scored.selectExpr(
        *_OUTPUT_COLUMNS,
        f"{_rounded_score_sql(' + '.join(feature_keys))} as anomaly_score",
        f"if(anomaly_score > 0, greatest({score_structs}).habit, null) as main_reason",
    )
    return with_row_number(
        total_scores, "anomaly_rank", [F.desc("anomaly_score"), "source_entry_no"]
    )


def _rounded_score_sql(value: str) -> str:
    """Return SQL for a positive value rounded to three decimals, or 0 otherwise.

    The condition skips rounding, which is slow, for most rows.
    """
    return f"if({value} > 0, round({value}, 3), 0)"


def _compute_log_amount_stats(entries: DataFrame, owner: str) -> DataFrame:
    """Compute the ``mean`` and standard deviation (``spread``) of log amounts per ``owner``.

    Like the category surprisal, it is materialized so Spark can decide whether to broadcast it.
    """
    grouped = entries.dropna(subset=[owner]).groupBy(owner)
    stddev = F.greatest(F.stddev("size"), F.lit(_MIN_STDDEV))
    return materialize(grouped.agg(F.avg("size").alias("mean"), stddev.alias("spread")))


def _compute_category_surprisal(
    entries: DataFrame, owner: str, choice: str
) -> DataFrame:
    """Compute the surprisal, in ``bits``, of rare ``choice`` values within each ``owner`` group.

    It is based on the combined probability of all values that are at most as frequent.
    """
    counts = checkpoint(entries.dropna(subset=[owner]).groupBy(owner, choice).count())
    # n entries have at most sqrt(2n) distinct counts, so these window partitions stay small.
    histogram = counts.groupBy(owner, "count").agg(F.sum("count").alias("entries"))
    window = Window.partitionBy(owner)
    tail_probability = F.sum("entries").over(window.orderBy("count")) / F.sum(
        "entries"
    ).over(window)
    surprisal = histogram.select(
        owner, "count", (-F.log2(tail_probability)).alias("bits")
    )
    rare_values = lookup(
        counts,
        surprisal.filter(F.col("bits") > _BASELINE_SURPRISAL_BITS),
        [owner, "count"],
        "inner",
    )
    return materialize(rare_values.drop("count"))
