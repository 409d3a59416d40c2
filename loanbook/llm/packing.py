"""Pack documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

Packing is planned from the histogram of chunk lengths alone, which has at most `capacity` entries
for any corpus. The plan is a list of patterns with counts. Spark then ranks the chunks of each
length, and a chunk's rank determines its slot in the plan.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.errors import InputError
from loanbook.functions.sql import named
from loanbook.llm.arrays import from_binary, concat_ranges, to_binary
from loanbook.llm.tasks import batch_udf
from loanbook.llm.tokens import ID_TYPE, Vocabulary, map_token_ids
from loanbook.operators.skew import get_shuffle_partitions
from loanbook.sources.scratch import temporary_table
from loanbook.sources.tables import create_small_df

CAPACITY = 4096

_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, repeats bigint, first_sequence bigint, at bigint"


class Pattern(NamedTuple):
    """A layout shared by `count` sequences of `used` tokens each. `contents` lists (length, repeats) in order."""

    used: int
    contents: tuple[tuple[int, int], ...]
    count: int

    def plus(self, length: int, count: int) -> "Pattern":
        """Return a pattern for `count` of these sequences, each with a chunk of `length` appended."""
        if self.contents and self.contents[-1][0] == length:
            return Pattern(
                self.used + length,
                (*self.contents[:-1], (length, self.contents[-1][1] + 1)),
                count,
            )
        return Pattern(self.used + length, (*self.contents, (length, 1)), count)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Tokenize and chunk all documents, then pack the chunks into padded sequences of `capacity` tokens."""
    id_type = vocabulary.narrowest_type()
    assigned_chunks = assign_sequences(
        chunk_documents(docs, vocabulary, capacity, id_type), capacity
    )
    return assemble_sequences(assigned_chunks, capacity, pad_id, id_type)


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    id_type: str = ID_TYPE,
) -> DataFrame:
    """Split each row's token ids into chunks: `doc_id`, `start`, `length`, `doc_tokens`, `ids` (`id_type` bytes).

    A document is split only if it exceeds `capacity`, into full chunks and a remainder. A null or empty text
    yields one chunk holding the end token id. Rows with a null or duplicate `doc_id` are separate documents.
    """

    def split_into_chunks(
        doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        sizes = np.diff(bounds)
        chunk_counts = -(-sizes // capacity)
        rows = np.repeat(np.arange(len(sizes)), chunk_counts)
        starts = capacity * concat_ranges(0, chunk_counts)
        offsets = np.append(bounds[rows] + starts, len(ids))
        columns = [
            doc_ids.take(rows),
            starts,
            np.diff(offsets),
            sizes[rows],
            to_binary(ids.astype(id_type), offsets),
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_token_ids(docs, vocabulary, split_into_chunks, schema)


def assign_sequences(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` within it, both zero-based.

    Existing `sequence_id` and `offset` columns are replaced; other columns pass through. Chunks of equal
    length are ordered by a hash, which also spreads adjacent documents across sequences. The result
    does not depend on partitioning.
    """
    spark = chunks.sparkSession
    chunks = temporary_table(chunks.drop("sequence_id", "offset"), compression="zstd")
    # Most chunks may share one length, so rank each length in buckets (consecutive hash ranges) to avoid skew.
    hash_expr = "xxhash64(doc_id, start) & 4294967295"
    bucketed = chunks.select(
        F.struct("*").alias("piece"),
        *named(
            length="length",
            order=hash_expr,
            stripe=f"shiftright(({hash_expr}) * {get_shuffle_partitions(spark)}, 32)",
        ),
    )
    bucket_counts = temporary_table(bucketed.groupBy("length", "stripe").count())
    histogram = dict(bucket_counts.groupBy("length").sum("count").take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise InputError(f"every piece must have a length from 1 to {capacity}")

    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY stripe) - count AS before"
    )
    rank_expr = "row_number() OVER (PARTITION BY length, stripe ORDER BY order, xxhash64(piece)) - 1 AS place"
    ranked = bucketed.selectExpr("*", rank_expr).join(
        bucket_counts.selectExpr("length", "stripe", offset_expr), ["length", "stripe"]
    )
    # Safe to broadcast: each length adds at most three patterns, so `capacity` alone bounds the number of slots.
    slots = F.broadcast(
        create_small_df(
            spark,
            _generate_slots(plan_packing_patterns(histogram, capacity)),
            _SLOT_SCHEMA,
        )
    )
    joined = ranked.withColumn("rank", F.expr("before + place")).join(slots, "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "at + (rank - first_rank) % repeats * length AS offset",
    )


def assemble_sequences(
    assigned_chunks: DataFrame,
    capacity: int = CAPACITY,
    pad_id: int = 0,
    id_type: str = ID_TYPE,
) -> DataFrame:
    """Return one row per `sequence_id`, with `input_ids` right-padded from `n_tokens` to `capacity`.

    `doc_ids`, `starts` and `lengths` describe its chunks in order, for attention masks and position ids.
    """
    chunk_expr = "struct(offset, doc_id, start, length, ids)"
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        *named(n_tokens="sum(length)", pieces=f"sort_array(collect_list({chunk_expr}))")
    )
    pad_udf = batch_udf(
        assigned_chunks.sparkSession,
        partial(_pad_sequences, capacity, pad_id, id_type),
        "array<int>",
        2**22,
        256,
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *named(doc_ids="pieces.doc_id", starts="pieces.start", lengths="pieces.length"),
        pad_udf(
            F.expr("aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))")
        ).alias("input_ids"),
    )


def plan_packing_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign the lengths in a histogram, longest first, to the shortest packs with enough remaining capacity.

    All packs with the same pattern receive a chunk in one step, so the runtime does not grow with the counts.
    """
    packs: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not packs or packs[0].used + length > capacity:
                # Opening one pack per chunk would leave them mostly empty when one length is very common.
                heapq.heappush(
                    packs, Pattern(0, (), -(-remaining // (capacity // length)))
                )
            shortest = heapq.heappop(packs)
            num_assigned = min(remaining, shortest.count)
            heapq.heappush(packs, shortest.plus(length, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    packs, shortest._replace(count=shortest.count - num_assigned)
                )
            remaining -= num_assigned
    return sorted(packs, reverse=True)


def _generate_slots(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot for each length in each pattern, mapping a range of chunk ranks to sequences and offsets."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * pattern.count
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += repeats * length
        first_sequence += pattern.count


def _pad_sequences(
    capacity: int, pad_id: int, id_type: str, sequences: pa.Array
) -> pa.Array:
    ids, bounds = from_binary(sequences, id_type)
    starts = capacity * np.arange(len(bounds))
    padded = np.full(starts[-1], pad_id, np.int32)
    padded[concat_ranges(starts[:-1], np.diff(bounds))] = ids
    return pa.ListArray.from_arrays(starts, padded)
