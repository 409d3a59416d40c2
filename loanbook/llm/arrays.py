"""Helpers for processing text batches as flat numpy arrays.

Variable-length rows are concatenated into one array, where row `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# Base for all polynomial hashes: an odd number close to 2^64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    offsets = np.flatnonzero(is_boundary)
    return sorted_values[offsets[:-1]], offsets


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a non-null string or binary column to flat `dtype` values and row offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as binary. Spark transfers binary much faster than arrays, which it handles element by element."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def append_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    """Append `suffix` to each text."""
    return pc.binary_join_element_wise(
        texts, pa.scalar(suffix, texts.type), pa.scalar("", texts.type)
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and row offsets of `texts`."""
    joined = str(from_binary(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def word_hashes(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, along with row offsets. `separators` must include the space character."""
    data, text_offsets = from_binary(append_suffix(texts, " "))
    normalized = (
        data.tobytes().translate(bytes.maketrans(separators, b" " * len(separators)))
        + b" " * 8
    )
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != SPACE, prepend=False)
    )
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]

    # Hash words in 8-byte chunks, so most words need only one read.
    uint64_windows = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    hashes = mix64(
        uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)
    long_word_idx = np.flatnonzero(sizes > 8)
    tail_chunk_counts = (sizes[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_chunk_counts)
    byte_offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_chunks = (
        uint64_windows[starts[word_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - byte_offsets, 8)]
    )
    hashes[long_word_idx] += np.add.reduceat(
        mix64(mix64(tail_chunks) + byte_offsets.view(np.uint64)),
        sizes_to_offsets(tail_chunk_counts)[:-1],
    )
    return hashes, np.searchsorted(starts, text_offsets)


def ngram_hashes(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each word n-gram within a row, along with row offsets."""
    num_windows = max(len(words) - n + 1, 0)
    hashes = words[:num_windows].copy()
    for shift in range(1, n):
        hashes *= HASH_BASE
        hashes += words[shift : shift + num_windows]
    ngram_counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return mix64(hashes[concat_ranges(offsets[:-1], ngram_counts)]), sizes_to_offsets(
        ngram_counts
    )
