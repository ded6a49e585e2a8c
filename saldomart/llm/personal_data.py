"""Detect personal data (PII) by bootstrapping context patterns (after Agichtein and Gravano, 2000).

Fixed rules find the seeds: email and IP addresses, card and phone numbers. The words around every
identifier-like token are patterns, and patterns and instances form a corpus-wide bipartite graph.
Each pattern is scored by the instances it matches. Each instance is scored by the trusted patterns
around it, and then contributes to the scores of its other patterns in the next iteration. This
finds values that no rule covers, such as a local phone number after "call me on".
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from saldomart.llm.batches import text_slices
from saldomart.llm.columns import doc_id, sanitize_text
from saldomart.llm.groups import (
    aggregate_salted,
    join_salted,
    add_salt,
    with_group_aggregates,
)
from saldomart.llm.identifiers import IDENTIFIER_HINT_PATTERN, find_mentions
from saldomart.storage.scratch import materialize

DISCOVERED_KIND = "identifier"

_MENTION = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.int64(),
        "patterns": pa.list_(pa.string()),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "mentions": pa.list_(_MENTION)})


@dataclass(frozen=True)
class Settings:
    """Confidence threshold for trusting a pattern, and the maximum number of iterations."""

    min_confidence: float = 0.8
    iterations: int = 3


def find_personal_data(
    documents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind, start, end, confidence``) for every row.

    Offsets are in code points, end exclusive. Rule-based spans come first, sorted by kind and
    start, with confidence 1. Discovered spans follow, sorted by start; they have kind
    ``identifier`` and never overlap other spans. A null or empty text has no spans. Null ids and
    duplicate rows pass through. The graph counts distinct values, so duplicates add no evidence.
    """
    scanned = materialize(
        _scan_mentions(documents).withColumn("row", F.monotonically_increasing_id())
    )
    mentions = scanned.select("row", F.inline("mentions"))

    candidates = add_salt(
        mentions.where("kind is null").drop("kind", "patterns"), "row"
    )
    accepted = aggregate_salted(candidates, "instance").join(
        _bootstrap(mentions, settings), "instance"
    )
    span = F.struct(F.lit(DISCOVERED_KIND).alias("kind"), "start", "end", "confidence")
    discovered = (
        join_salted(candidates, accepted, "instance")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("discovered"))
    )
    rule_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda seed: seed.dropFields("instance", "patterns").withField(
            "confidence", F.lit(1.0)
        ),
    )
    spans = F.concat(rule_spans, F.coalesce("discovered", F.array()))
    return scanned.join(discovered, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def _scan_mentions(documents: DataFrame) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in text_slices(batch["text"])):
                mentions = [
                    find_mentions(text) if text else []
                    for text in chunk["text"].to_pylist()
                ]
                yield pa.record_batch([chunk["doc_id"], mentions], schema=_SCAN_SCHEMA)

    prefiltered_text = F.when(
        F.col("text").rlike(IDENTIFIER_HINT_PATTERN), sanitize_text()
    ).otherwise("")
    texts = documents.select(doc_id(), prefiltered_text.alias("text"))
    return texts.mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA))


def _bootstrap(mentions: DataFrame, settings: Settings) -> DataFrame:
    """Return ``instance, confidence`` for the values matched by a trusted pattern."""
    graph = (
        mentions.select(F.explode("patterns").alias("pattern"), "instance", "kind")
        .groupBy("pattern", "instance")
        .agg(F.bool_or(F.isnotnull("kind")).alias("is_seed"))
        .withColumns({"doubt": F.lit(0.0), "all_doubt": F.lit(0.0)})
    )
    trusted_edge_count = 0
    for _ in range(settings.iterations):
        graph = _rescore(graph, settings)
        previous_count = trusted_edge_count
        trusted_edge_count = graph.where("doubt < 0").count()
        if trusted_edge_count == previous_count:
            break
    confidence = (-F.expm1("all_doubt")).alias("confidence")
    return graph.where("all_doubt < 0").select("instance", confidence).distinct()


def _rescore(graph: DataFrame, settings: Settings) -> DataFrame:
    """Score all patterns by their instances, then all instances by their patterns.

    An edge's ``doubt`` is ``log(1 - confidence)`` of its pattern, or 0 if the pattern is not
    trusted; ``all_doubt`` sums it over the instance's edges. An instance's vote for a pattern
    excludes that pattern's own contribution to prevent self-reinforcement. Smoothing with one
    negative pseudocount per pattern keeps a few chance matches from making it trusted. Results are
    rounded to nine decimals so that summation order cannot affect a threshold comparison.
    """
    vote = F.when(F.col("is_seed"), 1.0).otherwise(
        -F.expm1(F.col("all_doubt") - F.col("doubt"))
    )
    confidence = F.round(F.sum(vote) / (F.count("*") + 1), 9)
    with_confidence = with_group_aggregates(
        graph, "pattern", "instance", confidence=confidence
    )
    trusted_confidence = F.when(
        F.col("confidence") >= settings.min_confidence, F.col("confidence")
    )
    log_error_prob = F.zeroifnull(F.log1p(-trusted_confidence)).alias("doubt")
    edges = materialize(
        with_confidence.select("pattern", "instance", "is_seed", log_error_prob)
    )
    total_log_error_prob = F.round(F.sum("doubt"), 9)
    return materialize(
        with_group_aggregates(
            edges, "instance", "pattern", all_doubt=total_log_error_prob
        )
    )
