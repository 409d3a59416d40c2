"""A quality classifier based on learned subword embeddings (Joulin et al., EACL 2017).

Word unigrams, word bigrams and character n-grams are hashed to rows of an embedding table. The mean
embedding feeds a softmax layer, and both layers are trained with stochastic gradient descent.
Training uses a bounded sample; scoring is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.arrays import (
    HASH_BASE,
    code_points,
    mix64,
    find_runs,
    append_suffix,
    word_hashes,
)
from loanbook.llm.tasks import (
    batch_udf,
    select_id_and_text,
    iter_batch_slices,
    sanitize_text,
)
from loanbook.sources.scratch import temporary_table

CLASSES = (0, 1)
ACCEPTANCE_THRESHOLD = 0.5

_WHITE_SPACE = b" \t\n\v\f\r"
_END_OF_TEXT = "\x03"
_REPEAT_MARKER = np.uint64(1)
# An odd number near 2^32 divided by the golden ratio.
_CHARACTER_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    The training sample is limited to `max_rows` texts and `max_bytes` in total. Texts are never truncated.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    character_ngrams: Sequence[int] = (3, 4)
    epochs: int = 5
    min_updates: int = 5_000
    learning_rate: float = 0.2
    max_rows: int = 5_000
    max_bytes: int = 16 * 2**20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, and the softmax weights that map the mean embedding to `CLASSES`."""

    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a classifier to predict `label_column` of `labels` from the `text` of `docs`, joined on `doc_id`.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Rows are deduplicated,
    and a document with both labels is an example of both classes. With no examples, all texts score 0.5.
    The model does not depend on how the tables are partitioned.
    """
    sample = _collect_training_sample(docs, labels, label_column, settings)
    return _fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), settings)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 when the score is at least 0.5.

    Only `text` is read, without truncation; null is treated as empty. Every row is scored, including
    duplicates, and existing `score` and `predicted` columns are overwritten.
    """
    scored = docs.withColumn("score", _build_score_column(docs, model))
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def keep_accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows for which `with_quality` predicts 1, with their columns unchanged."""
    return docs.filter(_build_score_column(docs, model) >= ACCEPTANCE_THRESHOLD)


def _build_score_column(docs: DataFrame, model: QualityModel):
    # Mean pooling and the output layer are both linear, so each bucket's embedding reduces to one log-odds value.
    # The broadcast holds 2^bucket_bits values regardless of corpus size.
    bucket_log_odds = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    log_odds = docs.sparkSession.sparkContext.broadcast(bucket_log_odds)
    settings = model.settings

    def predict_proba(texts: pa.Array) -> np.ndarray:
        totals, counts = 0.0, 0
        for buckets, offsets in _extract_features(texts, settings):
            totals += np.add.reduceat(
                log_odds.value.take(buckets), offsets[:-1], dtype=np.float64
            )
            counts += np.diff(offsets)
        return (0.5 + 0.5 * np.tanh(totals / counts / 2)).round(9)

    return batch_udf(docs.sparkSession, predict_proba, "double")(sanitize_text("text"))


def _extract_features(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and per-text offsets for each n-gram type.

    The same suffix is appended to every text. This gives each text at least one feature, and makes
    n-grams that cross the start of a text independent of the preceding text in the batch.
    """
    words, offsets = word_hashes(append_suffix(texts, f" {_END_OF_TEXT}"), _WHITE_SPACE)
    # Replace consecutive repeats with a marker so the model can detect repetition of out-of-vocabulary words.
    words = np.where(words == np.roll(words, 1), _REPEAT_MARKER, words)
    for ngrams in (words, np.roll(words, 1) * HASH_BASE + words):
        yield (mix64(ngrams) >> (64 - settings.bucket_bits)).astype(np.uint32), offsets

    max_n = max(settings.character_ngrams)
    characters, offsets = code_points(append_suffix(texts, _END_OF_TEXT * max_n))
    ngrams = np.zeros_like(characters)
    for n in range(1, max_n + 1):
        ngrams = (np.roll(ngrams, 1) + characters) * _CHARACTER_BASE
        if n in settings.character_ngrams:
            yield ngrams >> (32 - settings.bucket_bits), offsets


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, settings: QualitySettings
) -> pa.Table:
    docs = select_id_and_text(docs)
    sort_keys = [F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id", "label"]
    valid_labels = labels.filter(F.col(label_column).cast("double").isin(*CLASSES))
    valid_labels = valid_labels.select(
        F.col("doc_id").cast("bigint"), F.col(label_column).cast("int").alias("label")
    )
    sampled_labels = (
        valid_labels.join(docs, "doc_id", "left_semi")
        .distinct()
        .orderBy(*sort_keys)
        .limit(settings.max_rows)
    )
    # Broadcast the sampled labels to avoid shuffling the corpus text. The limit caps the broadcast size.
    examples = temporary_table(
        docs.join(F.broadcast(sampled_labels), "doc_id").distinct()
    ).withColumns({"bytes": F.octet_length("text"), "digest": F.md5("text")})
    sort_keys.append("digest")
    sizes = (
        examples.drop("text")
        .filter(F.col("bytes") <= settings.max_bytes)
        .orderBy(*sort_keys)
        .limit(settings.max_rows)
    )
    within_budget = sizes.withColumn(
        "total", F.sum("bytes").over(Window.orderBy(*sort_keys))
    )
    within_budget = within_budget.filter(F.col("total") <= settings.max_bytes)
    sample = examples.join(
        F.broadcast(within_budget), ["doc_id", "label", "digest"], "left_semi"
    )
    return sample.toArrow().sort_by(
        [(name, "ascending") for name in ("doc_id", "label", "digest")]
    )


def _build_ngram_bags(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct n-gram buckets and their relative frequencies."""
    for batch_slice in iter_batch_slices(texts):
        features = list(_extract_features(texts[batch_slice], settings))
        for row in range(batch_slice.stop - batch_slice.start):
            row_buckets = np.concatenate(
                [
                    buckets[offsets[row] : offsets[row + 1]]
                    for buckets, offsets in features
                ]
            )
            distinct_buckets, run_offsets = find_runs(np.sort(row_buckets))
            yield distinct_buckets, (np.diff(run_offsets) / len(row_buckets)).astype(
                np.float32
            )


def _fit(
    texts: pa.Array, labels: np.ndarray, settings: QualitySettings
) -> QualityModel:
    rng = np.random.default_rng(settings.seed)
    # Initialise embeddings to zero so that n-grams unseen in training contribute no signal.
    embeddings = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    output_weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, len(CLASSES))
    ).astype(np.float32)
    bags = list(_build_ngram_bags(texts, settings))
    epochs = max(settings.epochs, -(-settings.min_updates // len(bags))) if bags else 0
    training_order = [
        example_idx for _ in range(epochs) for example_idx in rng.permutation(len(bags))
    ]

    for step, example_idx in enumerate(training_order):
        buckets, frequencies = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        logits = mean @ output_weights
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[example_idx]] -= 1
        error *= settings.learning_rate * (1 - step / len(training_order))
        # Normalise both updates by their input's squared norm so long and short texts train at the same rate.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(mean / (1 + mean @ mean), error)
    return QualityModel(settings, embeddings, output_weights)
