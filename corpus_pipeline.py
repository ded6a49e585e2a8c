"""From raw documents to a shuffled, tokenized training mix.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, including any extra ones. Null text is treated as empty, text is never truncated, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from saldomart.llm.byte_bpe import Vocabulary, encode
from saldomart.llm.exact_duplicates import drop_exact_duplicates
from saldomart.llm.mixing import mix_sources
from saldomart.llm.near_duplicates import drop_near_duplicates
from saldomart.llm.quality_classifier import keep_good_documents
from saldomart.llm.queries import train_quality_model, read_table
from saldomart.session import session_builder
from saldomart.storage.scratch import materialize

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Only the text is scored, so null ids have no effect and duplicate rows get the same result.
    """
    _limit_arrow_batch_size(spark)
    return keep_good_documents(docs, train_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null ids sort lowest."""
    _limit_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per cluster.

    Rows that share an id are deduplicated. Rows with a null id or no words are not clustered.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch, weighting each source by the square root of its size.

    A document sampled twice yields two identical rows. Null is treated as its own source.
    """
    return mix_sources(docs).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, lang, source, n_tokens, token_ids`` and a hash of the decoded text."""
    _limit_arrow_batch_size(spark)
    output_cols = ["token_ids", "decoded"]
    passthrough_cols = ["doc_id", "lang", "source"]
    encoded = encode(docs, Vocabulary.from_ranks(), output_cols, passthrough_cols)
    return encoded.selectExpr(
        "* except (decoded)", "sha2(decoded, 256) as decoded_sha256"
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, since reused Python workers retain their peak memory."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "2m")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
