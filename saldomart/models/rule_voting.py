"""An association rule classifier stored as a table, so features and labels need not fit in memory.

Each rule maps a feature to a label. Its confidence is the fraction of training rows with that
feature that have the label. The predicted label is the one with the highest total confidence.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldomart.operators.joins import hot_codes, lookup, salted_lookup
from saldomart.storage.scratch import materialize


@dataclass(frozen=True)
class RuleVoting:
    """A model of ``(feature, label, confidence)`` rules.

    Rows that match no rule fall back to the most frequent label.
    """

    rules: DataFrame
    fallback: str | None

    @classmethod
    def fit(
        cls, examples: DataFrame, min_confidence: float = 0.05, smoothing: int = 3
    ) -> "RuleVoting":
        """Fit the model on rows with a ``label`` and an array of distinct ``features``.

        ``smoothing`` is added to each feature's support, which down-weights rare features.
        Rules below ``min_confidence`` are dropped as noise, so a feature has at most
        ``1 / min_confidence`` rules.
        """
        # Append a null feature to every example to get label frequencies in the same aggregation.
        feature_expr = "explode(array_append(features, null)) as feature"
        pairs = examples.dropna(subset=["label"]).selectExpr("label", feature_expr)
        counts = materialize(pairs.groupBy("feature", "label").count())

        most_frequent = (
            counts.filter("feature is null").orderBy(F.desc("count"), "label").first()
        )
        support = (
            counts.dropna().groupBy("feature").agg(F.sum("count").alias("support"))
        )
        # Decimal sums are order-independent, which keeps predictions deterministic.
        confidence = (F.col("count") / (F.col("support") + smoothing)).cast(
            "decimal(7,6)"
        )
        rules = lookup(counts, support, "feature", "inner").select(
            "feature", "label", confidence.alias("confidence")
        )
        return cls(
            rules.filter(F.col("confidence") >= min_confidence),
            most_frequent and most_frequent.label,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace ``features`` with the predicted label in ``output_col``. Rows must be distinct.

        Skewed features are salted using the first non-feature column.
        """
        id_cols = [column for column in df.columns if column != "features"]
        exploded = df.select(*id_cols, F.explode_outer("features").alias("feature"))
        hot_keys = hot_codes(exploded.select("feature"))["feature"]
        with_rules = salted_lookup(
            exploded, self.rules, "feature", id_cols[0], hot_keys
        )
        votes = with_rules.groupBy(*id_cols, "label")
        sort_key = F.expr("struct(-zeroifnull(sum(confidence)), label) as ballot")
        prediction = F.coalesce(F.min("ballot").label, F.lit(self.fallback))
        return votes.agg(sort_key).groupBy(*id_cols).agg(prediction.alias(output_col))
