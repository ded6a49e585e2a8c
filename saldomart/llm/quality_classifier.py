"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into one embedding table. A document is the
mean of its feature embeddings, and a softmax layer turns that into class probabilities. Both are
learned by stochastic gradient descent, in one task on a bounded sample; scoring needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldomart.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_start_mask,
    split_words,
    to_byte_buffer,
    text_slices,
    hash_words,
)
from saldomart.llm.columns import doc_id, sanitize_text

KEEP_THRESHOLD = 0.3
_NUM_CLASSES = 2
# Every text has this feature once, so the mean embedding is defined even for an empty text.
_END_OF_TEXT = 0
# Replaces a word that repeats the previous one, so repetition has the same features for any word.
_REPEAT_MARKER = "same as before"
# Trained weights are fetched in chunks of this size. Spark copies a result several times on its way
# to Python, and the heap allocated for a large result is not released.
_PIECE_BYTES = 480 << 10


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters, and size limits for the training sample."""

    buckets: int = 1 << 19
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (3, 4)
    steps: int = 20_000
    learning_rate: float = 2.0
    max_training_rows: int = 5000
    max_training_bytes: int = 24 << 20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: one embedding per hashed feature, and the output layer weights."""

    settings: Settings
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability of label 1 for the whole text; null is scored as empty."""
        # The output layer is linear, so it can be applied to the embeddings before averaging.
        broadcast_logits = spark.sparkContext.broadcast(
            self.output.T @ self.embeddings.T
        )
        settings = self.settings

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            chunks = [
                _score(texts[rows], broadcast_logits.value, settings)
                for rows in text_slices(texts)
            ]
            return pa.chunked_array(chunks, pa.float64()).combine_chunks()

        return predict_probability(sanitize_text(text_col))


class _Features(NamedTuple):
    """Hashed features for a batch of texts. Subword features are stored once per distinct word."""

    words: TokenizedTexts
    subwords: np.ndarray
    subword_owners: np.ndarray
    pairs: np.ndarray
    pair_rows: np.ndarray


def train(
    documents: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id``, ``quality`` 0 or 1) from text alone.

    Whole texts are sampled in id hash order, up to ``max_training_rows`` and
    ``max_training_bytes``, so the sample does not depend on partitioning. Texts larger than half
    the byte limit are skipped. Labels with a null id or an invalid value are ignored, duplicates
    count once and conflicting labels both count. Without any valid label, every score is 0.5.
    """

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, targets = [], []
        for batch in batches:
            targets += batch["quality"].to_pylist()
            for rows in text_slices(batch["text"]):
                examples += _build_feature_bags(batch["text"][rows], settings)
        serialized = b"".join(
            layer.tobytes() for layer in _run_sgd(examples, targets, settings)
        )
        for index, start in enumerate(range(0, len(serialized), _PIECE_BYTES)):
            chunk = serialized[start : start + _PIECE_BYTES]
            yield pa.record_batch(
                {"number": pa.array([index], pa.int32()), "piece": [chunk]}
            )

    sample = _sample_training_data(documents, labels, settings).coalesce(1)
    dim = settings.dimensions
    model_bytes = (settings.buckets + _NUM_CLASSES) * dim * np.float32().itemsize
    chunks = sample.mapInArrow(fit_sample, "number int, piece binary")
    ordered_chunks = chunks.repartitionById(
        math.ceil(model_bytes / _PIECE_BYTES), "number"
    )
    weight_buffer = bytearray()
    for row in ordered_chunks.toLocalIterator():
        weight_buffer += row.piece
    if not weight_buffer:
        return QualityModel(settings, *_run_sgd([], [], settings))
    embeddings, output = np.split(
        np.frombuffer(weight_buffer, np.float32), [settings.buckets * dim]
    )
    return QualityModel(settings, embeddings.reshape(-1, dim), output.reshape(dim, -1))


def score_documents(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row, including null ids and duplicates."""
    scored = documents.select(
        doc_id(), model.score(documents.sparkSession).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and including duplicates."""
    return documents.filter(model.score(documents.sparkSession) >= threshold)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    sort_keys = [F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id", "quality"]
    text_bytes = F.octet_length("text")
    valid_labels = labels.filter("doc_id is not null and quality in (0, 1)")
    sampled_labels = valid_labels.select(
        doc_id(), F.col("quality").cast("int")
    ).distinct()
    sampled_labels = sampled_labels.orderBy(*sort_keys).limit(
        settings.max_training_rows
    )
    labelled = documents.select(doc_id(), "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    eligible = labelled.withColumn("text", sanitize_text()).filter(
        text_bytes <= settings.max_training_bytes / 2
    )
    cumulative_window = Window.orderBy(*sort_keys, "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        eligible.orderBy(*sort_keys, "text")
        .limit(settings.max_training_rows)
        .withColumn("bytes", F.sum(text_bytes).over(cumulative_window))
        .filter(F.col("bytes") <= settings.max_training_bytes)
        .select("text", "quality")
    )


def _run_sgd(
    examples: list[tuple[np.ndarray, np.ndarray]],
    targets: list[int],
    settings: Settings,
) -> tuple[np.ndarray, np.ndarray]:
    """Run SGD with one example per step and return the embeddings and output weights."""
    rng = np.random.default_rng(settings.seed)
    embeddings = rng.random((settings.buckets, settings.dimensions), np.float32)
    embeddings -= 0.5
    embeddings *= 2 / settings.dimensions
    output = np.zeros((settings.dimensions, _NUM_CLASSES), np.float32)
    # Fix the number of steps rather than epochs so that small samples also converge.
    epochs = math.ceil(settings.steps / len(examples)) if examples else 0
    order = [index for _ in range(epochs) for index in rng.permutation(len(examples))]
    for step, index in enumerate(order[: settings.steps]):
        feature_ids, feature_weights = examples[index]
        vectors = embeddings.take(feature_ids, axis=0)
        mean_embedding = feature_weights @ vectors
        error = _softmax(mean_embedding @ output)
        error[targets[index]] -= 1
        error *= settings.learning_rate * (1 - step / settings.steps)
        embeddings[feature_ids] = vectors - np.outer(feature_weights, output @ error)
        output -= np.outer(mean_embedding, error)
    return embeddings, output


def _extract_features(texts: pa.Array, settings: Settings) -> _Features:
    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(settings.buckets - 1)).astype(np.int32) + 1

    vocabulary, ids, rows = split_words(texts.cast(pa.string()))
    ids = np.where(run_start_mask(ids) | run_start_mask(rows), ids, len(vocabulary))
    words = TokenizedTexts(
        pa.concat_arrays([vocabulary, pa.array([_REPEAT_MARKER])]), ids, rows
    )
    hashes = hash_words(words.vocabulary)
    subwords = [to_buckets(hashes)]
    word_ids = [np.arange(len(hashes))]

    # Pad each word with spaces to mark its boundaries.
    padded = pc.binary_join_element_wise(" ", words.vocabulary, " ", "")
    code_points = np.frombuffer(
        to_byte_buffer(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_word_ids = np.repeat(word_ids[0], pc.utf8_length(padded).to_numpy())
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, max(settings.gram_lengths, default=0) + 1):
        ngram_hashes = mix64(ngram_hashes[:-1] + code_points[length - 1 :])
        if length in settings.gram_lengths:
            end_word_ids = char_word_ids[length - 1 :]
            within_word = char_word_ids[: len(ngram_hashes)] == end_word_ids
            subwords.append(to_buckets(ngram_hashes[within_word]))
            word_ids.append(end_word_ids[within_word])

    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    bigrams = to_buckets(
        mix64(hashes)[ids[bigram_starts]] + hashes[ids[bigram_starts + 1]]
    )
    return _Features(
        words,
        np.concatenate(subwords),
        np.concatenate(word_ids),
        bigrams,
        rows[bigram_starts],
    )


def _build_feature_bags(
    texts: pa.Array, settings: Settings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature ids and their relative frequencies."""
    features = _extract_features(texts, settings)
    subwords_by_word = features.subwords[
        np.argsort(features.subword_owners, kind="stable")
    ]
    subword_counts = np.bincount(features.subword_owners)
    offsets = lengths_to_offsets(subword_counts)
    split_rows = np.arange(1, len(texts))
    bags = []
    for word_ids, bigrams in zip(
        np.split(features.words.ids, np.searchsorted(features.words.rows, split_rows)),
        np.split(features.pairs, np.searchsorted(features.pair_rows, split_rows)),
    ):
        text_features = [
            subwords_by_word[
                concat_ranges(offsets[word_ids], subword_counts[word_ids])
            ],
            bigrams,
            [_END_OF_TEXT],
        ]
        feature_ids, counts = np.unique(
            np.concatenate(text_features, dtype=np.int32), return_counts=True
        )
        bags.append((feature_ids, (counts / counts.sum()).astype(np.float32)))
    return bags


def _score(
    texts: pa.Array, feature_logits: np.ndarray, settings: Settings
) -> np.ndarray:
    features = _extract_features(texts, settings)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        per_word = np.bincount(features.subword_owners, values[features.subwords])
        word_sums = np.bincount(
            features.words.rows, per_word[features.words.ids], len(texts)
        )
        bigram_sums = np.bincount(
            features.pair_rows, values[features.pairs], len(texts)
        )
        return word_sums + bigram_sums + float(values[_END_OF_TEXT])

    counts = sum_per_text(np.broadcast_to(1.0, settings.buckets))
    return _softmax(
        np.array([sum_per_text(values) / counts for values in feature_logits])
    )[1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
