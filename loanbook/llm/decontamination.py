"""Detect benchmark contamination in documents, including reordered or lightly edited items.

A seed is an n-gram of `min_match` words. Corpus seeds are hash-joined with benchmark seeds within each
task, so seeds are never shuffled. When the shared seeds could cover enough of an item, greedy string
tiling finds non-overlapping matches (tiles) in any order. An item counts as leaked into a document
if the tiles cover at least `min_coverage` of its words.

Text is tokenized into runs of letters and digits, with each Chinese character treated as a word. It is
lowercased, stripped of invisible characters and NFKD-normalized, so ligatures and full-width letters match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrays import ngram_hashes, concat_ranges, find_runs, word_hashes
from loanbook.llm.tasks import batch_udf, sanitize_text
from loanbook.llm.tiling import greedy_string_tiling
from loanbook.operators.ordered import with_running_totals
from loanbook.sources.scratch import temporary_table

LEAKS_TYPE = (
    "array<struct<item_id: bigint, coverage: double,"
    " tiles: array<struct<doc_start: int, item_start: int, length: int>>>>"
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Remove invisible characters, treat non-ASCII symbols as separators, and make each Chinese character a word.
_NORMALIZATION_RULES = {
    r"\p{Cf}": "",
    r"[^\x00-\x7F\pL\pM\pN]": " ",
    r"\p{Han}": r" \0 ",
}


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection thresholds and the amount of benchmark text to broadcast at once.

    A benchmark larger than `shard_bytes` is sharded by item. The documents are then scanned once per shard,
    and only the leaks are materialized between scans.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    shard_bytes: int = 16 * 2**20


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items whose `text` leaked anywhere into the row's `text`.

    Each leak has an `item_id`, `coverage` and `tiles`, with zero-based word offsets. Leaks are sorted by
    `item_id`. Null or empty text has no leaks, and items shorter than `min_match` words never match.
    Benchmark items are deduplicated. All rows are kept, and any existing `leaks` column is replaced.
    """
    return _match_benchmark(docs.drop("leaks"), benchmark, settings).select(
        "row.*", "leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows in which `with_leaks` finds no leaks, with their columns unchanged."""
    return (
        _match_benchmark(docs, benchmark, settings)
        .filter("size(leaks) = 0")
        .select("row.*")
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    spark = docs.sparkSession
    text = sanitize_text("row.text")
    df = docs.select(F.struct("*").alias("row")).withColumn(
        "digest", F.unhex(F.sha2(text, 256))
    )
    *prior_shards, last_shard = _shard_benchmark(benchmark, settings.shard_bytes)

    def broadcast_index(shard: DataFrame) -> Broadcast:
        return spark.sparkContext.broadcast(SeedIndex(shard.toArrow(), settings))

    def detect_leaks(index: Broadcast) -> Column:
        return batch_udf(spark, partial(_find_leaks, index), LEAKS_TYPE, 2**20)(text)

    def materialize_leaks(shard: DataFrame) -> DataFrame:
        index = broadcast_index(shard)
        try:
            shard_leaks = df.select("digest", detect_leaks(index).alias("leaks"))
            return temporary_table(shard_leaks.filter("size(leaks) > 0").distinct())
        finally:
            index.destroy()

    leak_tables = [materialize_leaks(shard) for shard in prior_shards]
    leaks = detect_leaks(broadcast_index(last_shard))
    if leak_tables:
        # Identical texts have identical leaks, so a digest has at most one row per shard, even with duplicates.
        by_digest = reduce(DataFrame.union, leak_tables).groupBy("digest")
        prior_leaks = temporary_table(
            by_digest.agg(F.flatten(F.collect_list("leaks")).alias("earlier"))
        )
        df, leaks = df.join(prior_leaks, "digest", "left"), F.concat(
            F.coalesce("earlier", F.array()), leaks
        )
    return df.select("row", F.sort_array(leaks).alias("leaks"))


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more shards, each smaller than `shard_bytes` plus one item."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text")
    ).distinct()
    items = with_running_totals(
        items, [], ["item_id", "text"], {"bytes": "octet_length(text) + 8"}
    )
    items = temporary_table(
        items.selectExpr(
            "item_id", "text", f"running_bytes DIV {shard_bytes:d} AS shard"
        )
    )
    shard_ids = sorted(row.shard for row in items.select("shard").distinct().collect())
    return [items.filter(F.col("shard") == shard_id) for shard_id in shard_ids] or [
        items
    ]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.utf8_lower(pc.utf8_normalize(texts, "NFKD"))
    for pattern, replacement in _NORMALIZATION_RULES.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return word_hashes(texts, _SEPARATORS)


class SeedIndex:
    """Tokenized benchmark items with an inverted index from each seed to its start offsets."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        self.settings = settings
        self.item_ids = items["item_id"].to_pylist()
        self.words, self.bounds = _words(items["text"].combine_chunks())
        seeds, seed_bounds = ngram_hashes(self.words, self.bounds, settings.min_match)
        order = np.argsort(seeds)
        self.starts = concat_ranges(self.bounds[:-1], np.diff(seed_bounds))[
            order
        ].astype(np.int32)
        self.seeds, self.start_bounds = find_runs(seeds[order])
        # Prefilter: a sparse table of hash prefixes rejects most corpus seeds with a single lookup.
        prefix_bits = max(len(self.seeds).bit_length() + 3, 20)
        self.shift = 64 - prefix_bits
        self.in_use = np.zeros(2**prefix_bits, bool)
        self.in_use[self.seeds >> self.shift] = True

    def join(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `seeds` that match a benchmark seed, and their seed IDs in the index."""
        positions = np.flatnonzero(
            self.in_use.take((seeds >> self.shift).view(np.int64))
        )
        seed_ids = np.searchsorted(self.seeds, seeds[positions]).clip(
            max=len(self.seeds) - 1
        )
        is_match = self.seeds[seed_ids] == seeds[positions]
        return positions[is_match], seed_ids[is_match]

    def leaks(
        self, words: np.ndarray, seed_positions: np.ndarray, seed_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the leaks in one document, given its words and its seed matches from `join`."""
        min_match = self.settings.min_match
        min_coverage = self.settings.min_coverage
        unique_ids = find_runs(np.sort(seed_ids))[0]
        occurrence_counts = (
            self.start_bounds[unique_ids + 1] - self.start_bounds[unique_ids]
        )
        starts = self.starts[
            concat_ranges(self.start_bounds[unique_ids], occurrence_counts)
        ]
        order = np.argsort(starts)
        starts = starts[order]
        item_seed_ids = np.repeat(unique_ids, occurrence_counts)[order]

        # Every tile consists of seeds, so coverage by shared seeds is an upper bound on tile coverage.
        item_indices, bounds = find_runs(
            np.searchsorted(self.bounds, starts, "right") - 1
        )
        max_covered = np.add.reduceat(
            np.diff(starts, prepend=-min_match).clip(max=min_match), bounds[:-1]
        )
        for i in np.flatnonzero(
            max_covered / (self.bounds[item_indices + 1] - self.bounds[item_indices])
            >= min_coverage
        ):
            item_words = self.words[
                self.bounds[item_indices[i]] : self.bounds[item_indices[i] + 1]
            ]
            match_positions = seed_positions[
                np.isin(seed_ids, item_seed_ids[bounds[i] : bounds[i + 1]])
            ]
            excerpt, positions = _extract_seed_windows(
                words, match_positions, min_match
            )
            tiles = greedy_string_tiling(item_words, excerpt, min_match)
            coverage = sum(tile.length for tile in tiles) / len(item_words)
            if coverage >= min_coverage:
                yield self.item_ids[item_indices[i]], coverage, [
                    (positions[start], *rest) for start, *rest in tiles
                ]


def _extract_seed_windows(
    words: np.ndarray, seed_positions: np.ndarray, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words covered by the given seeds, with a zero marking each gap, and their positions in `words`."""
    positions = find_runs(
        np.sort((seed_positions[:, None] + np.arange(min_match)).ravel())
    )[0]
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    return np.insert(words[positions], gaps, 0), np.insert(positions, gaps, -1)


def _find_leaks(shared: Broadcast, texts: pa.Array) -> list[list[tuple]]:
    index: SeedIndex = shared.value
    words, word_bounds = _words(texts)
    seeds, seed_bounds = ngram_hashes(words, word_bounds, index.settings.min_match)
    seed_positions, seed_ids = index.join(seeds)
    leaks = [[] for _ in range(len(texts))]
    rows, bounds = find_runs(np.searchsorted(seed_bounds, seed_positions, "right") - 1)
    for row, (start, stop) in zip(rows, pairwise(bounds), strict=True):
        doc_words = words[word_bounds[row] : word_bounds[row + 1]]
        leaks[row] += index.leaks(
            doc_words,
            seed_positions[start:stop] - seed_bounds[row],
            seed_ids[start:stop],
        )
    return leaks
