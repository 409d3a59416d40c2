"""Exact Jaccard similarity join on word shingles using prefix filtering (PPJoin+: Xiao, Wang, Lin and Yu, 2008).

When all sets use the same global order, rarest shingle first, two similar sets must share a shingle in their
short prefixes. Documents are joined on prefix shingles, and a candidate pair must pass the length, positional
and suffix filters before its overlap is computed, once per pair. Documents with identical sets form an
equivalence class, represented in the join by the smallest id. Groups are only counted, never collected, and the
counts are materialized before being joined back, so a skewed class, token or component can be split across tasks.

All functions in this module lower-case A-Z and split words on ASCII whitespace. A text shorter than the
shingle size yields one shingle; a null text or one without words matches nothing. Texts are compared in full.
Rows with the same `doc_id` are treated as one document, using the maximum of their texts. Shingles are
identified by 56-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.errors import InputError
from loanbook.functions.sql import named
from loanbook.llm.shingles import build_frequency_ordered_sets
from loanbook.operators.components import connected_components, union_find
from loanbook.operators.joins import join_lookup
from loanbook.operators.ordered import top_k_per_group
from loanbook.shipping import map_batches
from loanbook.sources.scratch import materialize_with_cleanup, temporary_table

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# The self-join on each prefix shingle is split into tiles of about this many postings per side.
TILE_SIDE = 500
# Hub comparison rounds stop once at most this many unresolved pairs remain per posting.
PAIRS_PER_POSTING = 50

_SUFFIX_DEPTH = 2
_POSTING = "struct(reach, size, doc_id, component)"


@dataclass(frozen=True)
class _SimilarityIndex:
    threshold: Fraction
    # One row per document: doc_id, n_shingles, class_id.
    members: DataFrame
    # One row per class representative that may have a match: doc_id, size, shared.
    records: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar class pairs (`a` < `b`, `jaccard`) and each document's class (`doc_id`, `class_id`).

    A cluster of n distinct near-duplicates has up to n * (n - 1) / 2 pairs, and all are returned.
    Use `group_near_duplicates` to avoid that cost. Rows with a null `doc_id` are excluded.
    """
    index = _build_index(docs, threshold, shingle_size)
    matches = _verify(
        _generate_cross_component_pairs(_build_postings(index)), index
    ).filter("jaccard IS NOT NULL")
    return matches, index.members.select("doc_id", "class_id")


def group_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    The components match those of the full similarity graph, but pairs that are already connected are skipped.
    Documents sharing a prefix shingle are first compared with just one of them, the hub, which merges a large
    cluster of near-duplicates in linear time. Only then are the remaining cross-component pairs generated.
    Rows with a null `doc_id` are excluded.
    """
    return materialize_with_cleanup(
        lambda: _assign_groups(_build_index(docs, threshold, shingle_size))
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row for the smallest `doc_id` in each near-duplicate group, with its columns unchanged.

    Rows with a null `doc_id` cannot be matched and are all kept.
    """
    groups = group_near_duplicates(docs, threshold, shingle_size)
    near_duplicate_ids = temporary_table(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    repeated_ids = temporary_table(
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .drop("count")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        near_duplicate_ids, "doc_id", "left_anti"
    )
    if not repeated_ids.isEmpty():
        order_by = [F.desc("row.text"), F.to_json("row")]
        deduplicated = top_k_per_group(
            rows.join(repeated_ids, "doc_id"), ["doc_id"], order_by, 1, "place"
        ).drop("place")
        rows = rows.join(repeated_ids, "doc_id", "left_anti").unionByName(deduplicated)
    return rows.select("row.*")


def _build_index(
    docs: DataFrame, threshold: float, shingle_size: int
) -> _SimilarityIndex:
    if not 0 < threshold <= 1:
        raise InputError("the similarity threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = temporary_table(
        build_frequency_ordered_sets(docs, shingle_size, exact_threshold)
    )
    singletons = shingle_sets.filter("fingerprint IS NULL")
    candidates = shingle_sets.filter("fingerprint IS NOT NULL")
    classes = temporary_table(
        candidates.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    )
    members = candidates.join(classes, "fingerprint").select(
        "doc_id", "n_shingles", "class_id"
    )
    members = members.union(
        singletons.selectExpr("doc_id", "n_shingles", "doc_id AS class_id")
    )
    records = candidates.join(classes, F.expr("doc_id = class_id"), "left_semi")
    return _SimilarityIndex(
        exact_threshold,
        members,
        temporary_table(records.selectExpr("doc_id", "n_shingles AS size", "shared")),
    )


def _assign_groups(index: _SimilarityIndex) -> DataFrame:
    checked_pairs = index.records.sparkSession.range(0).selectExpr(
        "id AS a", "id AS b", "double(NULL) AS jaccard"
    )
    labels = checked_pairs.selectExpr("a AS doc_id", "b AS component")
    postings = _build_postings(index)
    pending_count = float("inf")
    use_hubs = True
    while pending_count:
        pairs = (
            _generate_hub_pairs(postings)
            if use_hubs
            else _generate_cross_component_pairs(postings)
        )
        new_results = temporary_table(
            _verify(pairs.join(checked_pairs, ["a", "b"], "left_anti"), index)
        )
        checked_pairs = checked_pairs.unionByName(new_results)
        if not new_results.filter("jaccard IS NOT NULL").isEmpty():
            labels = _find_components(checked_pairs.filter("jaccard IS NOT NULL"))
        if not use_hubs:
            break
        # Drop each hub's posting, since it has now been checked against all others for its shingle.
        postings = _relabel_postings(postings.filter("doc_id != hub.doc_id"), labels)
        posting_count, pair_count = postings.agg(
            F.count("*"), F.expr("coalesce(sum(double(outsiders)), 0)")
        ).first()
        use_hubs = PAIRS_PER_POSTING * posting_count < pair_count <= 0.9 * pending_count
        pending_count = pair_count

    min_ids = temporary_table(
        labels.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    )
    min_ids = join_lookup(labels, min_ids, ["component"], "inner").selectExpr(
        "doc_id AS class_id", "lowest"
    )
    grouped = index.members.join(min_ids, "class_id", "left")
    return grouped.selectExpr(
        "doc_id", "n_shingles", "coalesce(lowest, class_id) AS component_id"
    )


def _build_postings(index: _SimilarityIndex) -> DataFrame:
    """Build and prune the postings for each prefix `token`. Each document starts as its own `component`.

    If `token` is the first one that two sets share, their overlap cannot exceed either suffix starting there.
    `reach` is the largest size of the other set for which that overlap meets the threshold (the positional
    filter). At the start of a set it equals size / threshold (the length filter).
    """
    numer, denom = index.threshold.as_integer_ratio()
    prefix_expr = f"slice(shared, 1, int(size(shared) - (size * {numer} + {denom - 1}) DIV {denom} + 1))"
    tokens = index.records.selectExpr(
        "doc_id", "size", "bigint(size(shared)) AS held", f"posexplode({prefix_expr})"
    )
    reach_expr = f"(held - pos) * {numer + denom} DIV {numer} - size AS reach"
    postings = tokens.selectExpr(
        "col AS token", "doc_id", "size", reach_expr, "doc_id AS component"
    )
    return _prune_postings(
        postings,
        postings.select("*", *named(holders="1L", least_size="size", hub=_POSTING)),
    )


def _relabel_postings(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply updated component labels to the postings and prune them again."""
    joined = postings.select("token", "doc_id", "size", "reach").join(
        labels, "doc_id", "left"
    )
    postings = joined.withColumn("component", F.coalesce("component", "doc_id"))
    aggregations = named(
        holders="count(*)", least_size="min(size)", hub=f"max({_POSTING})"
    )
    return _prune_postings(
        postings, postings.groupBy("token", "component").agg(*aggregations)
    )


def _prune_postings(postings: DataFrame, component_stats: DataFrame) -> DataFrame:
    """Materialize the postings that may still match another component, with per-token statistics.

    The statistics are the posting count (`holders`), the `largest` component, the number of postings outside
    it (`outsiders`), and the `hub`: the document sharing the most with others, typically the original of the
    duplicates. `component_stats` summarizes the postings by token and component.
    """
    token_stats = component_stats.groupBy("token").agg(
        *named(
            holders="sum(holders)",
            outsiders="sum(holders) - max(holders)",
            largest="max(struct(holders, component)).component",
            least_size="min(least_size)",
            hub="max(hub)",
        )
    )
    token_stats = temporary_table(token_stats.filter("outsiders > 0"))
    candidates = join_lookup(
        postings,
        token_stats,
        ["token"],
        "inner",
        token_stats.agg(F.max("holders")).first()[0] or 0,
    )
    return temporary_table(
        candidates.filter("reach >= least_size AND size <= hub.reach")
    )


def _filter_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Return distinct cross-component pairs of a posting and `other` that pass the length and positional filters."""
    filtered = candidates.filter(
        "component != other.component AND size <= other.reach AND other.size <= reach"
    )
    return filtered.selectExpr(
        "least(doc_id, other.doc_id) AS a", "greatest(doc_id, other.doc_id) AS b"
    ).distinct()


def _generate_hub_pairs(postings: DataFrame) -> DataFrame:
    return _filter_candidate_pairs(postings.withColumnRenamed("hub", "other"))


def _generate_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Self-join each token's postings in tiles, excluding the largest component on one side to skip pairs within it."""
    num_rows = f"(outsiders DIV {TILE_SIDE} + 1)"
    num_cols = f"(holders DIV {TILE_SIDE} + 1)"
    left = postings.filter("component != largest").selectExpr(
        "*",
        f"pmod(xxhash64(doc_id), {num_rows}) AS tile_row",
        f"explode(sequence(0, {num_cols} - 1)) AS tile_column",
    )
    right = postings.selectExpr(
        "token",
        f"{_POSTING} AS other",
        f"explode(sequence(0, {num_rows} - 1)) AS tile_row",
        f"pmod(xxhash64(doc_id), {num_cols}) AS tile_column",
    )
    candidates = left.join(right, ["token", "tile_row", "tile_column"])
    return _filter_candidate_pairs(
        candidates.filter("other.component = largest OR doc_id < other.doc_id")
    )


def _verify(pairs: DataFrame, index: _SimilarityIndex) -> DataFrame:
    """Return each pair with its `jaccard` similarity, which is null if below the threshold."""
    for side in "ab":
        pairs = pairs.join(
            index.records.toDF(side, f"size_{side}", f"shared_{side}"), side
        )
    return map_batches(
        pairs,
        partial(_compute_similarities, index.threshold),
        "a bigint, b bigint, jaccard double",
    )


def _compute_similarities(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    numer, denom = threshold.as_integer_ratio()

    def compute_jaccard(x: np.ndarray, y: np.ndarray, total_size: int) -> float | None:
        min_overlap = -(-total_size * numer // (numer + denom))
        if hamming_lower_bound(x, y, _SUFFIX_DEPTH) > len(x) + len(y) - 2 * min_overlap:
            return None
        overlap = len(np.intersect1d(x, y, assume_unique=True))
        return overlap / (total_size - overlap) if overlap >= min_overlap else None

    for batch in batches:
        xs, ys = (
            (tokens.values.to_numpy() for tokens in batch[name])
            for name in ("shared_a", "shared_b")
        )
        sizes = (batch["size_a"].to_numpy() + batch["size_b"].to_numpy()).tolist()
        yield batch.select(["a", "b"]).append_column(
            "jaccard", pa.array(map(compute_jaccard, xs, ys, sizes), pa.float64())
        )


def hamming_lower_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Return a lower bound on the size of the symmetric difference of two sorted sets (the suffix filter).

    Both sets are split recursively at the middle token of `x`, up to `depth` levels. Corresponding
    partitions differ by at least the difference in their sizes.
    """
    if not (depth and len(x) and len(y)):
        return abs(len(x) - len(y))
    middle = len(x) // 2
    y_split = int(y.searchsorted(x[middle]))
    found = int(y_split < len(y) and y[y_split] == x[middle])
    left_bound = hamming_lower_bound(x[:middle], y[:y_split], depth - 1)
    return (
        left_bound
        + 1
        - found
        + hamming_lower_bound(x[middle + 1 :], y[y_split + found :], depth - 1)
    )


def _find_components(edges: DataFrame) -> DataFrame:
    def label_remaining(remaining_edges: DataFrame) -> DataFrame:
        return map_batches(
            remaining_edges.coalesce(1),
            _label_remaining_components,
            "node bigint, component bigint",
        )

    return temporary_table(
        connected_components(edges.select("a", "b"), label_remaining).toDF(
            "doc_id", "component"
        )
    )


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on the bounded set of edges left after graph contraction.

    This runs on an executor so that edges are never collected to the driver.
    """
    edges = (
        edge
        for batch in batches
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True)
    )
    labels = np.array(union_find(edges), np.int64).reshape(-1, 2)
    yield pa.record_batch({"node": labels[:, 0], "component": labels[:, 1]})
