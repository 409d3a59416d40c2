"""Tests that approximate queries stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from loanbook.plans.history.loads import estimate_distinct_loans
from loanbook.plans.loans import read_extract, read_reports
from loanbook.plans.profiling.queries import PERCENTILES, SIZE_MEASURES
from loanbook.schema import CSV_COLUMNS
from tests import books
from tests.support import QUERIES, assert_same_rows, select_from


@pytest.fixture(scope="module", params=["sample tables", "odd rows"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "odd rows":
        return books.write_tables(
            tmp_path_factory.mktemp("odd"), books.generate_test_tables()
        )
    return str(data_root / "sf0.1")


def read_raw_values(data_dir, column):
    return (
        pq.read_table(f"{data_dir}/loan_extract.parquet", columns=[column])[column]
        .drop_null()
        .to_pylist()
    )


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_column_cardinality(spark, data_dir):
    profile = QUERIES["approx_column_cardinality"](spark, data_dir).collect()
    assert tuple(row.column_name for row in profile) == CSV_COLUMNS
    for column, non_null_count, estimate in profile:
        values = read_raw_values(data_dir, column)
        assert non_null_count == len(values) and is_close_count(
            estimate, len(set(values))
        )


def test_approx_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for grade, *values in select_from(
        "extract_loans", ", ".join(["grade", *SIZE_MEASURES]), data_dir
    ):
        for measure, value in zip(SIZE_MEASURES, values):
            if value is not None:
                groups[grade, measure].append(value)
    estimates = QUERIES["approx_quantiles_by_grade"](spark, data_dir).collect()
    assert len(estimates) == len(groups) * len(PERCENTILES)
    for grade, measure, pct, size, estimate in estimates:
        values = sorted(groups[grade, measure])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * size + 1
        assert size == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= size * pct / 100 <= max_rank + tolerance


def test_approx_frequent_employers(spark, data_dir):
    exact = Counter(
        filter(
            None,
            (
                title.strip(" ").lower()
                for title in read_raw_values(data_dir, "emp_title")
            ),
        )
    )
    estimates = dict(QUERIES["approx_frequent_employers"](spark, data_dir).collect())
    error_bound = 0.001 * exact.total()
    assert {
        title for title, count in exact.items() if count >= 2 * error_bound
    } <= estimates.keys()
    assert all(
        exact[title] >= error_bound >= abs(exact[title] - estimate)
        for title, estimate in estimates.items()
    )


def test_approx_distinct_loan_counts(spark, data_dir):
    seen_hashes = {
        loan_hash
        for (loan_hash,) in select_from("extract_loans", "loan_hash", data_dir)
    }
    hashes_by_load = dict(
        select_from(
            "loan_reports",
            "load_no, list(loan_hash)",
            data_dir,
            "true GROUP BY load_no",
        )
    )
    row_counts = Counter(
        pq.read_table(f"{data_dir}/loan_loads.parquet")["load_no"].to_pylist()
    )
    estimates = sorted(QUERIES["approx_loans_seen"](spark, data_dir).collect())
    assert {row.load_no: row.row_count for row in estimates} == row_counts
    for load_no, _, per_load, cumulative in estimates:
        seen_hashes.update(hashes_by_load[load_no])
        assert is_close_count(
            per_load, len(set(hashes_by_load[load_no]))
        ) and is_close_count(cumulative, len(seen_hashes))


def test_incremental_estimates_need_only_stored_sketches(spark, data_dir, tmp_path):
    extract_df = read_extract(spark, data_dir)
    reports_df = read_reports(spark, data_dir)
    full_df = estimate_distinct_loans(
        extract_df,
        reports_df.union(reports_df).repartition(3),
        str(tmp_path / "at_once"),
    )
    estimate_distinct_loans(
        extract_df, reports_df.filter("load_no <= 2"), str(tmp_path / "in_steps")
    )
    incremental_df = estimate_distinct_loans(
        extract_df.limit(0),
        reports_df.filter("load_no >= 2"),
        str(tmp_path / "in_steps"),
    )
    assert_same_rows(incremental_df.drop("row_count"), full_df.drop("row_count"))
