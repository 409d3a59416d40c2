import numpy as np
import pyarrow as pa
import pytest

from loanbook.llm import search
from loanbook.llm.search import top_inner_products
from loanbook.sources.tables import create_small_df
from tests.support import assert_same_rows


def create_embeddings_df(spark, rows, element_type="bigint"):
    return create_small_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (sum(x * y for x, y in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("spread", "number"), [(1, "bigint"), (300, "bigint"), (300, "double")]
)
def test_multi_block_search_matches_brute_force(spark, spread, number):
    rng = np.random.default_rng(spread)
    matrix = rng.normal(size=(400, 6)) * rng.lognormal(size=(400, 1)) * spread
    matrix[::3] = matrix[0]
    rows = list(
        enumerate((matrix if number == "double" else matrix.astype(int)).tolist())
    )
    result = top_inner_products(
        create_embeddings_df(spark, rows[::2], number),
        create_embeddings_df(spark, rows, number),
        5,
        True,
        700,
    )
    assert_same_rows(result, brute_force_top_k(rows[::2], rows, 5))


def test_bounds_prune_most_inner_products(monkeypatch):
    rng = np.random.default_rng(1)
    product_counts = []
    original_inner_products = search._inner_products
    matrix = rng.normal(size=(5_000, 16)) * 0.8 ** np.arange(16)
    prepared = search._prepare_vectors(
        pa.table({"vec_id": np.arange(5_000), "embedding": list(matrix)}), np.eye(16), 4
    )
    monkeypatch.setattr(
        search,
        "_inner_products",
        lambda *args: product_counts.append(len(args[1]))
        or original_inner_products(*args),
    )
    assert (
        len(
            search._search(
                prepared.take(slice(50)), prepared, np.full(50, -np.inf), 5, False
            )
        )
        == 250
    )
    assert sum(product_counts) < 0.1 * 50 * 5_000


def test_prunes_blocks_of_low_norm_vectors(spark, monkeypatch):
    rows = [(i, [1_000 // i, i % 3]) for i in range(1, 801)]
    searched_counts = []
    original_search_cells = search._search_cells
    monkeypatch.setattr(
        search,
        "_search_cells",
        lambda *args: searched_counts.append(args[-1].count())
        or original_search_cells(*args),
    )
    result = top_inner_products(
        create_embeddings_df(spark, rows[:40]),
        create_embeddings_df(spark, rows),
        5,
        True,
    )
    assert_same_rows(result, brute_force_top_k(rows[:40], rows, 5))
    assert searched_counts[0] < len(rows) and searched_counts[1] == 0


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, -1.0, 5.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [9.0]),
    ]
    df = create_embeddings_df(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (2, [0.0])], "double"
    )
    df = df.selectExpr("*", "0 AS length", "0 AS score", "0 AS rank")
    expected = [
        (*row[:3], float(row[3]))
        for row in brute_force_top_k(valid_rows, valid_rows, 5)
    ]
    assert_same_rows(top_inner_products(df, df, 5, skip_own=True), expected)
    assert top_inner_products(df.limit(0), df, 5).collect() == []
    assert top_inner_products(df, df.limit(0), 5).collect() == []


def test_integer_scores_are_exact_within_bigint_range(spark):
    rows = [
        (1, [2**40, 1]),
        (2, [2**40, 0]),
        (3, [-(2**41), 0]),
        (4, [2**22, 1]),
        (5, [2**22, 2]),
        (6, [-(2**40), 0]),
    ]
    assert_same_rows(
        top_inner_products(
            create_embeddings_df(spark, rows),
            create_embeddings_df(spark, rows),
            4,
            True,
        ),
        brute_force_top_k(rows, rows, 4),
    )
