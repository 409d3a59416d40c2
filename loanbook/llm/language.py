"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. A trigram is encoded by binding its letter vectors: each
is rotated by its position, then they are multiplied element-wise. A profile bundles (sums) trigram vectors.
A document is assigned the language whose prototype, the profile of all its training text, has the highest
cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.errors import InputError
from loanbook.llm.arrays import (
    HASH_BASE,
    SPACE,
    code_points,
    mix64,
    find_runs,
    append_suffix,
)
from loanbook.llm.tasks import batch_udf, rebatch, sanitize_text
from loanbook.shipping import map_batches

UNDETERMINED = "und"
DIMENSIONS = 2048
# More distinct labels than there are languages means the column is not a language column.
MAX_LANGUAGES = 8192

_LETTER_BITS = 21
# All texts in a batch are bundled with one matrix product, computed in chunks of trigrams.
_BATCH_BYTES = 2**20
_BATCH_ROWS = 256
_TRIGRAMS_PER_PRODUCT = 512


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, with a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_model(
    docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageModel:
    """Train one prototype per `lang` from the full `text` of all rows.

    Rows with a null `lang` or no letters are ignored, and duplicate rows count each time.
    Trigram counts are pre-aggregated per batch before the shuffle, so a dominant language causes no skew.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        sanitize_text("lang"), sanitize_text("text")
    )
    counts = map_batches(
        labelled, _count_by_language, "lang string, trigram bigint, count bigint"
    )
    counts = counts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))
    batch_profiles = map_batches(
        counts,
        partial(_bundle_by_language, dimensions),
        "lang string, profile array<bigint>",
    )
    sums = (
        batch_profiles.select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    profiles = sums.groupBy("lang").agg(
        F.expr("sort_array(collect_list(struct(pos, value))).value AS profile")
    )
    profile_table = profiles.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(profile_table) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} different values")
    prototypes = (
        pc.list_flatten(profile_table["profile"]).to_numpy().reshape(-1, dimensions)
    )
    return LanguageModel(profile_table["lang"].to_pylist(), _l2_normalize(prototypes))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the cosine similarity to that language's prototype, floored at 0.

    Only `text` is read, without truncation. Null texts and texts without letters get `und` with score 0, as
    do all texts if the model has no languages. Ties go to the first language in alphabetical order.
    All rows are kept, including duplicates, and existing `lang_pred` and `score` columns are replaced.
    """
    # The broadcast is bounded: the model holds at most `MAX_LANGUAGES` vectors.
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    result_type = "struct<lang_pred: string, score: double>"
    predict_udf = batch_udf(
        docs.sparkSession,
        lambda texts: _predict_languages(model_bc.value, texts),
        result_type,
        _BATCH_BYTES,
        _BATCH_ROWS,
    )
    result = predict_udf(sanitize_text("text"))
    return docs.withColumns(
        {"lang_pred": result["lang_pred"], "score": result["score"]}
    )


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom +1/-1 vector for each code point. Vectors are hash-derived, so any alphabet works."""
    seeds = letters.astype(np.uint64)[:, None] << 32 | np.arange(
        -(-dimensions // 64), dtype=np.uint64
    )
    bits = np.unpackbits(
        mix64(seeds * HASH_BASE).astype("<u8").view(np.uint8), axis=1, count=dimensions
    )
    return 1 - 2 * bits.view(np.int8)


def _predict_languages(
    model: LanguageModel, texts: pa.Array
) -> list[tuple[str, float]]:
    results = [(UNDETERMINED, 0.0)] * len(texts)
    if model.languages:
        rows, trigrams, counts = _count_trigrams(texts, np.arange(len(texts)))
        profiles = _bundle_profiles(
            rows, trigrams, counts, len(texts), model.prototypes.shape[1]
        )
        similarities = (_l2_normalize(profiles) @ model.prototypes.T).round(9)
        for row in np.flatnonzero(np.bincount(rows)):
            results[row] = model.languages[similarities[row].argmax()], max(
                similarities[row].max(), 0.0
            )
    return results


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", _BATCH_BYTES, _BATCH_ROWS):
        languages = batch["lang"].dictionary_encode()
        groups, trigrams, counts = _count_trigrams(
            batch["text"], languages.indices.to_numpy()
        )
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(groups),
                "trigram": trigrams,
                "count": counts,
            }
        )


def _bundle_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("trigram")
        languages = batch["lang"].dictionary_encode()
        groups, trigrams, counts = (
            col.to_numpy()
            for col in (languages.indices, batch["trigram"], batch["count"])
        )
        profiles = _bundle_profiles(
            groups, trigrams, counts, len(languages.dictionary), dimensions, np.float64
        )
        yield pa.record_batch(
            {"lang": languages.dictionary, "profile": list(profiles.astype(np.int64))}
        )


@cache
def _build_letter_lookup() -> np.ndarray:
    points = np.arange(0x110000, dtype="<u4")
    return np.where(np.strings.isalpha(points.view("<U1")), points, SPACE)


def _count_trigrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group, trigram and count arrays sorted by trigram, where text `i` belongs to `groups[i]`.

    Letters are lower-cased, each run of non-letters collapses to one space, and each text is treated as
    having a single leading and trailing space.
    """
    points, bounds = code_points(append_suffix(pc.utf8_lower(texts), " "))
    symbols = _build_letter_lookup().take(points)
    is_letter = symbols != SPACE
    keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    symbols = symbols[keep_indices]
    bounds = np.searchsorted(keep_indices, bounds)

    # Dictionary-encode the batch's alphabet so that the trigram and group fit in one 64-bit sort key.
    is_present = np.bincount(symbols) > 0
    alphabet = np.flatnonzero(is_present)
    codes = (np.cumsum(is_present) - 1).take(symbols)
    radix = len(alphabet)
    keys = ((np.roll(codes, 1) * radix + codes) * radix + np.roll(codes, -1)) * len(
        texts
    )
    keys += np.repeat(groups, np.diff(bounds))
    # Drop the trigram centered on each text's trailing space, since it would span two texts.
    keys, run_bounds = find_runs(np.sort(np.delete(keys, bounds[bounds > 0] - 1)))

    codes, trigram_groups = np.divmod(keys, len(texts))
    codes, code_bounds = find_runs(codes)
    first = alphabet[codes // radix**2]
    second = alphabet[codes // radix % radix]
    third = alphabet[codes % radix]
    trigrams = first << 2 * _LETTER_BITS | second << _LETTER_BITS | third
    return (
        trigram_groups,
        np.repeat(trigrams, np.diff(code_bounds)),
        np.diff(run_bounds),
    )


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    vectors = np.ones((len(trigrams), dimensions), np.int8)
    for position in range(3):
        letters, inverse = np.unique(
            trigrams >> position * _LETTER_BITS & 2**_LETTER_BITS - 1,
            return_inverse=True,
        )
        vectors *= np.roll(letter_vectors(letters, dimensions), position, axis=1)[
            inverse
        ]
    return vectors


def _bundle_profiles(
    groups: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    num_groups: int,
    dimensions: int,
    dtype: type = np.float32,
) -> np.ndarray:
    """Compute the profiles of `num_groups` groups from their counts, which must be sorted by trigram.

    Each trigram is weighted by the square root of its count, so one repeated word cannot dominate a text.
    Weights are rounded to integers, which makes the sums exact and order-independent.
    """
    weights = np.rint(4 * np.sqrt(counts))
    unique_trigrams, bounds = find_runs(trigrams)
    profiles = np.zeros((num_groups, dimensions))
    for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_PRODUCT):
        stop = min(start + _TRIGRAMS_PER_PRODUCT, len(unique_trigrams))
        chunk = slice(bounds[start], bounds[stop])
        matrix = np.zeros((num_groups, stop - start), dtype)
        matrix[
            groups[chunk],
            np.repeat(np.arange(stop - start), np.diff(bounds[start : stop + 1])),
        ] = weights[chunk]
        profiles += matrix @ _bind_trigrams(
            unique_trigrams[start:stop], dimensions
        ).astype(dtype)
    return profiles


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
