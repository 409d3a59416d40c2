"""Exact top-k inner product search, based on LEMP (Teflioudi et al., 2015) and FEXIPRO (Li et al., 2017).

Candidates are scanned by descending norm and pruned by comparing two Cauchy-Schwarz bounds with a query's
current k-th best score. A query terminates early once the product of the norms falls below that score. For
the second bound, vectors are rotated onto the candidates' singular vectors, which concentrates an inner product
in the leading components: their partial sum plus the product of the residual norms bounds the score.
Exact scores are computed from the original components, and only for pairs that pass both bounds.

Spark range-partitions the candidates into blocks by norm. All queries first search the block with the largest
norms to get a score threshold, then search only the blocks whose norms are large enough to reach it.
Queries are also split into blocks, so neither side has to be small.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loanbook.functions.sql import named
from loanbook.llm.arrays import concat_ranges, find_runs
from loanbook.operators.ordered import top_k_per_group
from loanbook.operators.skew import get_shuffle_partitions
from loanbook.shipping import map_batches
from loanbook.sources.scratch import temporary_table

BLOCK_COMPONENTS = 2**21
# Fraction of the candidates' total squared norm that the leading components must capture.
LEADING_ENERGY_RATIO = 0.8

_QUERIES_PER_SCAN = 1024
_CANDIDATES_PER_STEP = 512
_COMPONENTS_PER_PRODUCT = 2**20
# Relative tolerance added to the bounds, well above floating-point rounding error.
_TOLERANCE = 1e-9
_NO_SCORE = "double('-Infinity')"
_BLOCK_PAIR_KEYS = ("query_block", "block")
_BIGINT = np.iinfo(np.int64)


class _Vectors(NamedTuple):
    ids: np.ndarray
    components: np.ndarray
    lengths: np.ndarray
    # Leading rotated components, residual norm and a margin. The dot product of two rows is the score's upper bound.
    bounding: np.ndarray

    def take(self, rows: slice | np.ndarray) -> "_Vectors":
        return _Vectors(*(field[rows] for field in self))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = False,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties go to the smaller `vec_id`.
    `skip_own` excludes the candidate with the same id as the query. If both sides hold integers, scores are
    exact bigints, clamped to the bigint range on overflow; otherwise they are doubles.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Vectors with fewer dimensions are zero-padded.
    """
    spark = queries.sparkSession
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, numeric_type
    ), _filter_valid_vectors(candidates, numeric_type)
    query_shape, candidate_shape = (
        df.agg(
            *named(rows="count(*)", width="greatest(max(size(embedding)), 1)")
        ).first()
        for df in (queries, candidates)
    )
    width = max(query_shape.width, candidate_shape.width)
    # The broadcast is a width x width matrix regardless of the number of vectors.
    rotation = spark.sparkContext.broadcast(_compute_svd_basis(candidates, width))

    query_blocks = query_shape.rows * width // block_components + 1
    candidate_blocks = max(
        candidate_shape.rows * width // block_components + 1,
        get_shuffle_partitions(spark),
    )
    partitioned_by_norm = candidates.repartitionByRange(
        candidate_blocks, F.desc("length"), "vec_id"
    )
    blocks = temporary_table(
        partitioned_by_norm.selectExpr("*", "bigint(spark_partition_id()) AS block")
    )
    search = partial(_search_cells, rotation, query_blocks, k, skip_own, numeric_type)

    initial_queries = queries.select("*", *named(to_beat=_NO_SCORE, block="0L"))
    initial_matches = temporary_table(
        search(initial_queries, blocks.filter("block = 0"))
    )
    pending_queries = temporary_table(
        _compute_search_bounds(queries, initial_matches, blocks.filter("block > 0"), k)
    )
    pending_blocks = blocks.filter(
        F.col("block").between(
            1, pending_queries.selectExpr("max(last_block)").scalar()
        )
    )
    remaining_matches = search(
        pending_queries.selectExpr("*", "explode(sequence(1L, last_block)) AS block"),
        pending_blocks,
    )

    top_k = top_k_per_group(
        initial_matches.union(remaining_matches),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
        "rank",
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, number: str) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(f"array<{number}>")
    )
    valid = typed.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    )
    deduplicated = valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    norm_expr = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    return temporary_table(deduplicated.select("*", *named(length=norm_expr)))


def _compute_search_bounds(
    queries: DataFrame, matches: DataFrame, blocks: DataFrame, k: int
) -> DataFrame:
    """Return each query's threshold `to_beat` from `matches`, and the `last_block` that could reach it, if any."""
    kth_score = f"if(count(*) = {k:d} AND min(score) != {_BIGINT.min}, double(min(score)), NULL)"
    thresholds = matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        *named(to_beat=kth_score)
    )
    max_norms = (
        blocks.groupBy("block")
        .agg(*named(longest="max(length)"))
        .selectExpr("collect_list(struct(block, longest))")
    )
    joined = queries.join(thresholds, "vec_id", "left")
    joined = joined.withColumns(
        {
            "to_beat": F.expr(f"coalesce(to_beat, {_NO_SCORE})"),
            "tops": max_norms.scalar(),
        }
    )
    eligible_blocks = f"filter(tops, top -> top.longest * length * {(1 + _TOLERANCE) ** 2}D >= to_beat).block"
    return joined.selectExpr(
        "vec_id", "embedding", "to_beat", f"array_max({eligible_blocks}) AS last_block"
    )


def _search_cells(
    rotation: Broadcast,
    query_blocks: int,
    k: int,
    skip_own: bool,
    number: str,
    queries: DataFrame,
    blocks: DataFrame,
) -> DataFrame:
    """For each (query, `block`) row, return the block's top `k` candidates among those that may reach `to_beat`."""

    def group_by_block_pair(df: DataFrame, query_block_expr: str, *extra_columns: str):
        keyed = df.selectExpr(
            "vec_id",
            "embedding",
            *extra_columns,
            "block",
            f"{query_block_expr} AS query_block",
        )
        return keyed.repartition(
            get_shuffle_partitions(df.sparkSession), *_BLOCK_PAIR_KEYS
        ).groupBy(*_BLOCK_PAIR_KEYS)

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        vector_sets = (
            _prepare_vectors(rows, *rotation.value)
            for rows in (query_rows, candidate_rows)
        )
        return _search(*vector_sets, query_rows["to_beat"].to_numpy(), k, skip_own)

    grouped_queries = group_by_block_pair(
        queries, f"pmod(xxhash64(vec_id), {query_blocks})", "to_beat"
    )
    cogrouped = grouped_queries.cogroup(
        group_by_block_pair(blocks, f"explode(sequence(0L, {query_blocks - 1}))")
    )
    return cogrouped.applyInArrow(
        search, f"query_id bigint, vec_id bigint, score {number}"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def _compute_svd_basis(candidates: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors, from their Gram matrix, and the number of leading components."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            _to_matrix(batch["embedding"], width).astype(np.float64)
            for batch in batches
        )
        total = sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((width, width))
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums = map_batches(
        candidates.select("embedding"),
        compute_partial_gram,
        "cell bigint, value double",
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((width, width))
    gram.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    basis, energies, _ = np.linalg.svd(gram)
    return (
        basis,
        int(np.searchsorted(np.cumsum(energies), LEADING_ENERGY_RATIO * energies.sum()))
        + 1,
    )


def _prepare_vectors(rows: pa.Table, basis: np.ndarray, num_leading: int) -> _Vectors:
    components = _to_matrix(rows["embedding"], len(basis))
    rotated = components @ basis
    norms = np.linalg.norm(rotated, axis=1)
    residual_norms = np.linalg.norm(rotated[:, num_leading:], axis=1)
    bounding = np.column_stack(
        [rotated[:, :num_leading], residual_norms, norms * _TOLERANCE**0.5]
    )
    return _Vectors(
        rows["vec_id"].to_numpy(), components, norms * (1 + _TOLERANCE), bounding
    )


def _search(
    queries: _Vectors, candidates: _Vectors, to_beat: np.ndarray, k: int, skip_own: bool
) -> pa.Table:
    candidates = candidates.take(np.argsort(-candidates.lengths))
    batches = np.array_split(
        np.arange(len(to_beat)), len(to_beat) // _QUERIES_PER_SCAN + 1
    )
    return pa.concat_tables(
        _scan_top_k(queries.take(rows), candidates, to_beat[rows], k, skip_own)
        for rows in batches
    )


def _scan_top_k(
    queries: _Vectors, candidates: _Vectors, to_beat: np.ndarray, k: int, skip_own: bool
) -> pa.Table:
    """Return the top `k` candidates for each query in a batch. `candidates` must be sorted by descending norm."""
    query_idx = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    scores = np.empty(0, queries.components.dtype)
    start = 0
    while start < len(candidates.ids):
        active = np.flatnonzero(queries.lengths * candidates.lengths[start] >= to_beat)
        if not len(active):
            break
        # Start with small batches, because nothing can be pruned until the queries have score thresholds.
        batch = candidates.take(
            slice(start, start + min(start + k + 1, _CANDIDATES_PER_STEP))
        )
        start += len(batch.ids)
        rows, columns = np.nonzero(
            queries.bounding[active] @ batch.bounding.T >= to_beat[active, None]
        )
        rows = active[rows]
        if skip_own:
            ids_differ = queries.ids[rows] != batch.ids[columns]
            rows = rows[ids_differ]
            columns = columns[ids_differ]

        query_idx = np.append(query_idx, rows)
        ids = np.append(ids, batch.ids[columns])
        scores = np.append(scores, _inner_products(queries, rows, batch, columns))
        order = np.lexsort((~ids, scores, query_idx))[::-1]
        ranks = concat_ranges(0, np.diff(find_runs(query_idx[order])[1]))
        kth_idx = order[ranks == k - 1]
        top_k_idx = order[ranks < k]
        # A score clamped to the bigint minimum cannot be a threshold: it would prune candidates that tie with it.
        kth_idx = kth_idx[scores[kth_idx] != _BIGINT.min]
        to_beat[query_idx[kth_idx]] = np.maximum(
            to_beat[query_idx[kth_idx]], scores[kth_idx]
        )
        query_idx = query_idx[top_k_idx]
        ids = ids[top_k_idx]
        scores = scores[top_k_idx]
    return pa.table(
        {"query_id": queries.ids[query_idx], "vec_id": ids, "score": scores}
    )


def _inner_products(
    queries: _Vectors, rows: np.ndarray, candidates: _Vectors, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), queries.components.dtype)
    may_overflow = (
        scores.dtype == np.int64
        and queries.lengths.max() * candidates.lengths.max() >= _BIGINT.max
    )
    pairs_per_product = _COMPONENTS_PER_PRODUCT // queries.components.shape[1] + 1
    for start in range(0, len(rows), pairs_per_product):
        pairs = slice(start, start + pairs_per_product)
        left = queries.components[rows[pairs]]
        right = candidates.components[columns[pairs]]
        if may_overflow:
            scores[pairs] = (
                (left.astype(object) * right).sum(axis=1).clip(_BIGINT.min, _BIGINT.max)
            )
        else:
            scores[pairs] = np.einsum("ij,ij->i", left, right)
    return scores
