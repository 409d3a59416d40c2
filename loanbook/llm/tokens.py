"""Batch tokenization of text using the `tokenizers` library."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loanbook.errors import InputError
from loanbook.llm.arrays import (
    SPACE,
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)
from loanbook.llm.tasks import select_id_and_text, rebatch, iter_batch_slices
from loanbook.shipping import map_batches

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = "<u4"
REMEMBERED_WORDS = 1_000_000

_BATCH_BYTES = 4 * 2**20
_ID_LIST_TYPE = pa.list_(pa.uint32())
_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_VISIBLE = (_BYTES > SPACE) & (_BYTES < 0x7F)
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_IS_NON_SPACE_START = (_BYTES > SPACE) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))
_PROBE_TEXT = "It's 12,5 or  so... Ünï,côde.\n\nNext line\n x.y, z\t \n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id.

    A relative `file` is resolved against `TOKENIZER_DIR`. Executors do not need access to the file.

    `by_words` declares that no token crosses the start of a word or of its trailing punctuation, as in
    byte-level and word-level BPE. Each worker then encodes each distinct word only once, which produces the
    same ids several times faster.
    """

    file: str
    end_id: int
    by_words: bool = False

    def definition(self) -> str:
        """Return the contents of the tokenizer file."""
        return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), self.file).read_text(
            encoding="utf-8"
        )

    def narrowest_type(self) -> str:
        """Return the smallest unsigned NumPy dtype that fits every token id."""
        return np.min_scalar_type(
            max(
                self.end_id, *Tokenizer.from_str(self.definition()).get_vocab().values()
            )
        ).str


def map_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    batch_fn: Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Tokenize `docs` and apply `batch_fn(doc_ids, ids, offsets)` to each batch to produce the output rows.

    Each document's full `text` is encoded without adding special tokens, then the end id is appended.
    Null text is treated as empty.
    """
    definition = vocabulary.definition()
    if vocabulary.by_words and not Encoder(definition).splits_at_words():
        raise InputError(
            f"{vocabulary.file} has tokens that span words, so it cannot be used with by_words"
        )
    # The broadcast is the size of the tokenizer file, regardless of corpus size.
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", _BATCH_BYTES):
            encoder = _get_cached_encoder(broadcast_definition.value)
            ids, offsets = (encoder.by_words if vocabulary.by_words else encoder.whole)(
                batch["text"]
            )
            terminated_ids = np.insert(ids, offsets[1:], vocabulary.end_id).astype(
                ID_TYPE, copy=False
            )
            yield batch_fn(
                batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))
            )

    return map_batches(select_id_and_text(docs), encode_batches, schema)


class Encoder:
    """A tokenizer wrapper that caches token ids for up to `REMEMBERED_WORDS` words."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LIST_TYPE)

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each text in full and return the flattened ids and per-text offsets."""
        ids = self._encode(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as `whole`, running the tokenizer only on uncached words."""
        data, text_offsets = from_binary(texts)
        word_boundaries = _find_word_boundaries(data, text_offsets)
        words = to_binary(data, word_boundaries).view(pa.string()).dictionary_encode()
        ids_by_word = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()
        token_counts = np.diff(offsets)[word_indices]
        ids = ids_by_word.values.to_numpy()[
            concat_ranges(offsets[word_indices], token_counts)
        ]
        return (
            ids,
            sizes_to_offsets(token_counts)[
                np.searchsorted(word_boundaries, text_offsets)
            ],
        )

    def splits_at_words(self) -> bool:
        """Check that `whole` and `by_words` agree on a probe text covering every kind of word boundary."""
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(self.whole(probe)[0], self.by_words(probe)[0])

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            self._words, self._word_ids = (
                self._words[: REMEMBERED_WORDS // 2],
                self._word_ids[: REMEMBERED_WORDS // 2],
            )
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode(words.take(cache_misses))]
        )
        # Arrow's memory pool would otherwise retain the memory of every previous copy of the two cache arrays.
        pa.default_memory_pool().release_unused()
        return self._word_ids.take(cache_indices)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = []
        for batch_slice in iter_batch_slices(texts, max_rows=1000):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.chunked_array(chunks, _ID_LIST_TYPE).combine_chunks()


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Return this worker's encoder. Spark reuses Python workers, so tasks share its word cache."""
    # Each task has one core, so tokenizer threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where UTF-8 texts can be split without changing their tokens.

    Splits occur before a word's leading space, before a comma or period that follows a letter, and
    before a newline that follows a visible character. Whitespace runs are never split anywhere else.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    spaces = np.flatnonzero((data == SPACE) & ~is_boundary[1:])
    is_boundary[spaces[_IS_NON_SPACE_START[data[spaces + 1]]]] = True
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
    newlines = np.flatnonzero(data == ord("\n"))
    is_boundary[newlines[_IS_VISIBLE[data[newlines - 1]]]] = True
    return np.flatnonzero(is_boundary)
