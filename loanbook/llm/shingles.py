"""Build each document's set of word shingles, ordered by ascending document frequency.

The ordering needs the document frequency of every shingle, but one row per shingle would be several times
the size of the corpus. Instead, documents are hash-partitioned into blocks and shingles into buckets, and
the data shuffled between a block and a bucket is packed into one row:

1. Each block pre-aggregates its shingles and emits a four-byte key and a count per shingle to its bucket.
2. Each bucket sums the partial counts and returns a one-byte frequency class per key.
3. Each block recomputes its shingles and sorts every set by frequency class.

This avoids skew: even a very common shingle reaches its bucket only once per block. Blocks are keyed on
`doc_id`, so duplicate texts are spread out and a retried task gets the same block regardless of row order.
"""

import hashlib
import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    ngram_hashes,
    concat_ranges,
    find_runs,
    to_binary,
    word_hashes,
)
from loanbook.llm.tasks import select_id_and_text, iter_batch_slices
from loanbook.operators.skew import get_shuffle_partitions
from loanbook.shipping import ship_library

# Block size scales with the square root of the corpus size, so each packed row covers about this many bytes of text.
TEXT_BYTES_PER_ROW = 400
BLOCK_BYTES = 8 * 2**20
MAX_BLOCK_BYTES = 128 * 2**20

_WHITE_SPACE = b" \t\n\v\f\r"
# A token is a shingle hash with its frequency class in the high bits, so tokens sort rarest first.
_HASH_BITS, _MAX_RARITY_CLASS = 56, 127
# Per-row overhead added to the text size when sizing blocks.
_ROW_BYTES = 64


def build_frequency_ordered_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, a `fingerprint` of the shingle set, and the sorted token array `shared`.

    `shared` omits shingles unique to the document, which would sort first and cannot appear in any
    intersection. If the remaining fraction of the set is below `threshold`, the entire prefix is unique
    and the document has no near-duplicates, so `fingerprint` and `shared` are null.

    Rows with a null `doc_id` are dropped. Rows are deduplicated by `doc_id`, keeping the greatest text.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    total_bytes = docs.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_partitions = get_shuffle_partitions(spark)
    block_bytes = min(
        max(math.isqrt(total_bytes * TEXT_BYTES_PER_ROW), BLOCK_BYTES), MAX_BLOCK_BYTES
    )
    num_blocks = max(
        total_bytes // block_bytes + 1, min(2 * num_partitions, total_bytes // 2**16)
    )

    def repartition_and_group(df: DataFrame, key: str):
        return df.repartition(num_partitions, key).groupBy(key)

    # Both consumers of `blocks` reuse the same shuffle.
    blocks = repartition_and_group(
        docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), num_blocks)), "block"
    )
    partial_counts = blocks.applyInArrow(
        lambda block: _count_block_shingles(block, shingle_size, num_blocks),
        "bucket bigint, sender bigint, keys binary, counts binary",
    )
    frequency_classes = repartition_and_group(partial_counts, "bucket").applyInArrow(
        _compute_frequency_classes, "sender bigint, bucket bigint, classes binary"
    )
    return blocks.cogroup(
        repartition_and_group(frequency_classes, "sender")
    ).applyInArrow(
        lambda block, block_classes: _sort_shingles_by_frequency(
            block, block_classes, shingle_size, num_blocks, threshold
        ),
        "doc_id bigint, n_shingles bigint, fingerprint binary, shared array<bigint>",
    )


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size` words
    produces one shingle, and a text with no words produces none.
    """
    shingle_sets = []
    for batch_slice in iter_batch_slices(texts):
        hashes, offsets = word_hashes(pc.ascii_lower(texts[batch_slice]), _WHITE_SPACE)
        word_counts = np.diff(offsets)
        padded_offsets = sizes_to_offsets(
            np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
        )
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = hashes
        shingles, offsets = ngram_hashes(padded, padded_offsets, shingle_size)
        shingles = (shingles >> (64 - _HASH_BITS)).view(np.int64)
        shingle_sets += [
            find_runs(np.sort(shingles[start:stop]))[0]
            for start, stop in pairwise(offsets.tolist())
        ]
    return np.concatenate(shingle_sets), sizes_to_offsets(
        np.array([len(shingle_set) for shingle_set in shingle_sets])
    )


def _shingle_block(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = pc.sort_indices(
        block, [("doc_id", "ascending"), ("text", "descending")]
    ).to_numpy()
    doc_ids, offsets = find_runs(block["doc_id"].to_numpy()[order])
    return doc_ids, *build_shingle_sets(
        block["text"].take(order[offsets[:-1]]).combine_chunks(), shingle_size
    )


def _compute_counter_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return a key per shingle, with its bucket in the high bits and its counter id in the low 32 bits.

    Occasional key collisions overestimate a shingle's frequency. The ordering is still consistent across
    documents, which is all that prefix filtering needs to be exact.
    """
    return shingles % (num_buckets << 32)


def _count_block_shingles(
    block: pa.Table, shingle_size: int, num_buckets: int
) -> pa.Table:
    counter_keys, run_offsets = find_runs(
        np.sort(
            _compute_counter_keys(_shingle_block(block, shingle_size)[1], num_buckets)
        )
    )
    used_buckets, offsets = find_runs(counter_keys >> 32)
    return pa.table(
        {
            "bucket": used_buckets,
            "sender": np.full(len(used_buckets), block["block"][0].as_py()),
            "keys": to_binary(counter_keys.astype("<u4"), offsets),
            "counts": to_binary(np.diff(run_offsets).astype("<u4"), offsets),
        }
    )


def _compute_frequency_classes(bucket: pa.Table) -> pa.Table:
    (keys, offsets), (counts, _) = from_binary(bucket["keys"], "<u4"), from_binary(
        bucket["counts"], "<u4"
    )
    _, counter_idx = np.unique(keys, return_inverse=True)
    # Classes are log-scaled: class 0 is a frequency of one, with three classes per doubling.
    classes = np.minimum(
        np.ceil(3 * np.log2(np.bincount(counter_idx, counts))), _MAX_RARITY_CLASS
    ).astype(np.uint8)
    return bucket.select(["sender", "bucket"]).append_column(
        "classes", to_binary(classes[counter_idx], offsets)
    )


def _sort_shingles_by_frequency(
    block: pa.Table,
    block_classes: pa.Table,
    shingle_size: int,
    num_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    doc_ids, shingles, offsets = _shingle_block(block, shingle_size)
    _, counter_idx = np.unique(
        _compute_counter_keys(shingles, num_buckets), return_inverse=True
    )
    classes = from_binary(block_classes.sort_by("bucket")["classes"])[0][counter_idx]
    shared_idx = np.flatnonzero(classes)
    tokens = classes[shared_idx].astype(np.int64) << _HASH_BITS | shingles[shared_idx]

    fingerprints, shared = [], []
    pairs = zip(
        np.split(shingles, offsets[1:-1]),
        np.split(tokens, np.searchsorted(shared_idx, offsets[1:-1])),
        strict=True,
    )
    for shingle_set, shared_tokens in pairs:
        is_candidate = (
            len(shingle_set)
            and len(shared_tokens) * threshold.denominator
            >= len(shingle_set) * threshold.numerator
        )
        fingerprints.append(
            hashlib.sha256(shingle_set).digest()[:16] if is_candidate else None
        )
        shared.append(np.sort(shared_tokens) if is_candidate else None)
    columns = [
        doc_ids,
        np.diff(offsets),
        pa.array(fingerprints, pa.binary()),
        pa.array(shared, pa.list_(pa.int64())),
    ]
    return pa.table(columns, ["doc_id", "n_shingles", "fingerprint", "shared"])
