"""Queries that apply the operators to a corpus directory's tables and return auditable results.

Texts and token ids are reported as SHA-256 digests; the operators themselves return full values.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.llm import byte_bpe, chat, near_duplicates, quality_classifier
from saldomart.llm.batches import map_rows
from saldomart.llm.exact_duplicates import exact_duplicates
from saldomart.llm.identifiers import RULE_KINDS
from saldomart.llm.license_scan import scan_licenses
from saldomart.llm.mixing import mix_sources
from saldomart.llm.personal_data import find_personal_data
from saldomart.llm.quality_rules import evaluate_quality
from saldomart.llm.repeated_passages import remove_repeated_passages

# DuckDB reference implementations of two of the queries. They are not designed to scale.
EXACT_DUPLICATE_GROUPS_SQL = """
select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size,
    row_number() over (copies order by doc_id desc) = 1 as kept,
    sha256(coalesce(text, '')) as text_sha256
from documents
window copies as (partition by coalesce(text, ''))
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
with recursive split as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents),
sets as (
    select doc_id, case when len(words) < 2 then words
        else list_distinct([words[i] || ' ' || words[i + 1] for i in range(1, len(words))])
    end as shingles
    from split),
members as (select doc_id, len(shingles) as size, unnest(shingles) as shingle from sets),
links as (
    select one.doc_id, other.doc_id as other_id
    from members as one join members as other using (shingle)
    group by one.doc_id, other.doc_id, one.size, other.size
    having 100 * count(*) >= 80 * (one.size + other.size - count(*))),
reached as (
    select doc_id, doc_id as other_id from sets
    union
    select reached.doc_id, links.other_id
    from reached join links on reached.other_id = links.doc_id)
select doc_id, any_value(len(shingles)) as n_shingles, min(other_id) as component_id,
    doc_id = min(other_id) as kept
from sets join reached using (doc_id)
group by doc_id
"""

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_table(spark: SparkSession, corpus: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``. Only rule-based matches are counted."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(F.transform(spans, format_span), ",")

    return find_personal_data(read_table(spark, corpus)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_rule_results(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's length, repetition and language distance metrics and ``kept`` flag."""
    return evaluate_quality(read_table(spark, corpus))


def token_round_trip(
    spark: SparkSession, corpus: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_ranks(ranks)
    encoded = byte_bpe.encode(
        read_table(spark, corpus), vocabulary, ["packed_ids", "decoded"]
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_quality_model(
    spark: SparkSession, corpus: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier on a corpus's labels, excluding the holdout set."""
    labels = read_table(spark, corpus, "labels").filter(~is_held_out())
    return quality_classifier.train(read_table(spark, corpus), labels)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's predicted probability of being high quality and its holdout flag."""
    model = train_quality_model(spark, corpus)
    scored = quality_classifier.score_documents(read_table(spark, corpus), model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    settings = near_duplicates.Settings(shingle_words=2)
    return near_duplicates.near_duplicates(read_table(spark, corpus), settings)


def license_labels(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's license labels. ``score`` is its best notice score, or 0 if none."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, corpus)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Build one shuffled epoch with each source weighted by the square root of its size."""
    documents = read_table(spark, corpus)
    mix_columns = ["copy_no", "target_weight", "repeat_rate", "shuffle_key"]
    return mix_sources(documents.drop(*mix_columns)).select("document.*", *mix_columns)


def repeated_passage_removal(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove repeated passages of 100+ bytes; return counts and a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, corpus)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group documents with identical text and mark the one to keep in each group."""
    return exact_duplicates(read_table(spark, corpus))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the parsed turns and loss text.

    Partial digests cannot be merged, so all parts of a conversation stream through one task.
    """
    parts = chat.parse_conversations(chat.format_conversations(turns))
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    group_by_conversation = partial(groupby, key=itemgetter("conv_id"))
    return map_rows(
        sorted_parts,
        lambda rows: starmap(_digest_conversation, group_by_conversation(rows)),
        _CHAT_DIGEST_SCHEMA,
    )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        counts["n_turns"] += len(part["turns"])
        counts["loss_chars"] += len(part["loss_text"])
        counts["formatted_chars"] += part["formatted_chars"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | counts | digests
