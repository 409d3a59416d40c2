"""Tests that every exact query returns the same result as its reference SQL statement."""

from functools import partial

import pytest

from loanbook import plain_sql
from tests import books
from tests.support import (
    QUERIES,
    SMALL_TASK_SETTINGS,
    assert_matches_sql,
    configured,
    physical_plan,
    submit_checks,
)

EXACT_QUERIES = [name for name in QUERIES if plain_sql.has_statement(name)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def compare(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in physical_plan(result_df)
    ]
    assert_matches_sql(result_df, name, data_dir)


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, data_root):
    return submit_checks(request, partial(compare, spark, str(data_root / "sf0.01")))


@pytest.fixture(scope="module")
def odd_comparisons(request, spark, tmp_path_factory):
    data_dir = books.write_tables(
        tmp_path_factory.mktemp("odd"), books.generate_test_tables()
    )
    with configured(spark, SMALL_TASK_SETTINGS):
        return submit_checks(request, partial(compare, spark, data_dir))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_sample_tables(sample_comparisons, name):
    sample_comparisons[name].result()


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_cases_with_hot_key_splitting(odd_comparisons, name):
    odd_comparisons[name].result()
