"""Mix sources to target weights using Poisson sampling.

A source's sampling rate is its share of the byte budget divided by its size. Each of its documents
is replicated a Poisson-distributed number of times with that mean. Counts come from inverse CDF
sampling on a document hash, so they are deterministic across runs, partitionings and task retries.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldomart.llm.columns import typed_literal, utf8_bytes
from saldomart.llm.groups import aggregate_salted, join_salted, add_salt
from saldomart.storage.scratch import materialize


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents by source and return one row per copy, globally shuffled.

    The columns are ``document`` (the input row as a struct), ``copy_no`` (1-based), the source's
    ``target_weight`` and ``repeat_rate``, and the ``shuffle_key`` that the rows are sorted by.

    Weights are fractions of the total text bytes, and the expected output size is ``epochs`` times
    the input size. ``weights`` are normalized to sum to 1 over the sources that have text; unlisted
    sources get 0. By default, a source's weight is its size to the power ``exponent``.

    A null source is treated as ``""``. An empty or null text adds no bytes but is sampled at its
    source's rate, which is 0 if the source has no text at all. Rows with the same id and text get
    the same number of copies, including rows with null ids.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("Weights and epochs must not be negative.")
    rows = documents.select(
        F.struct("*").alias("document"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.length(utf8_bytes()).alias("bytes"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    rows = add_salt(rows, "draw")
    source_sizes = materialize(aggregate_salted(rows, "source", size=F.sum("bytes")))
    rates = materialize(_with_sampling_rates(source_sizes, weights, exponent, epochs))

    uniform_sample = _hash_to_unit_interval(F.col("draw"))
    cdf_index = F.size(
        F.filter("poisson.cumulative", lambda cdf: cdf <= uniform_sample)
    )
    with_counts = join_salted(rows, rates, "source").withColumn(
        "copies", F.col("poisson.low") + cdf_index
    )
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    copies = with_counts.withColumn("copy_no", F.explode(copy_numbers)).select(
        "document",
        "copy_no",
        "target_weight",
        "repeat_rate",
        _hash_to_unit_interval(F.xxhash64("draw", "copy_no")).alias("shuffle_key"),
    )
    # Uniform keys make equal-width ranges balanced, which avoids the sampling pass of ``orderBy``.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_id = (F.col("shuffle_key") * num_partitions).cast("int")
    return copies.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_table(mean: float) -> dict:
    """Return a Poisson CDF table: the ``cumulative`` probabilities of counts starting at ``low``.

    The truncated tails are below double precision. Probabilities are computed in log space to
    avoid underflow for large means.
    """
    if mean == 0:
        return {"low": 0, "cumulative": [1.0]}
    half_width = 9 * math.sqrt(mean) + 20
    low = max(0, int(mean - half_width))
    high = int(mean + half_width)
    log_weights = np.cumsum([0.0, *np.log(mean / np.arange(low + 1, high + 1))])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return {"low": low, "cumulative": (cumulative / cumulative[-1]).tolist()}


def _with_sampling_rates(
    source_sizes: DataFrame,
    weights: Mapping[str, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    @F.arrow_udf("low int, cumulative array<double>")
    def build_poisson_tables(means: pa.Array) -> pa.Array:
        table_type = pa.struct(
            [("low", pa.int32()), ("cumulative", pa.list_(pa.float64()))]
        )
        return pa.array([poisson_table(mean) for mean in means.to_pylist()], table_type)

    if weights is None:
        raw_weight = F.pow(
            F.col("size") / source_sizes.agg(F.max("size")).scalar(), exponent
        )
    else:
        scale = sum(weights.values()) or 1
        fractions = {source: weight / scale for source, weight in weights.items()}
        raw_weight = F.try_element_at(
            typed_literal(fractions, "map<string, double>"), F.col("source")
        )
    # Cast to decimal so the sum does not depend on the order of addition.
    raw_weight = F.zeroifnull(F.when(F.col("size") > 0, raw_weight)).cast(
        "decimal(28, 18)"
    )
    with_weights = source_sizes.withColumn("wish", raw_weight)
    total_weight, total_bytes = with_weights.agg(F.sum("wish"), F.sum("size")).first()
    normalized = with_weights.withColumn(
        "target_weight", F.col("wish") / float(total_weight or 1)
    )
    rate = F.try_divide(F.col("target_weight") * (epochs * (total_bytes or 0)), "size")
    with_rates = normalized.withColumn("repeat_rate", F.zeroifnull(rate))
    return with_rates.withColumn("poisson", build_poisson_tables("repeat_rate")).drop(
        "wish", "size"
    )


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map the top 53 bits of a hash to a double in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)
