"""Tests that every query handles empty input tables."""

import pytest

from loanbook.errors import InputError
from tests import books
from tests.support import QUERIES, submit_checks

# These queries report on a fixed list of columns, checks or totals. All others return no rows.
FIXED_ROW_COUNTS = {
    "portfolio_overview": 1,
    "key_collisions": 1,
    "table_shape": 1,
    "scorecard_points": 1,
    "default_odds_ratios": 5,
    "portfolio_loss_distribution": 5,
    "validate_warehouse": 17,
    "rerun_warehouse": 17,
    "cast_failure_audit": 26,
    "attribute_correlations": 36,
    "scan_csv_typed": 40,
    "infer_csv_types": 40,
    "publish_raw_table": 40,
    "approx_column_cardinality": 40,
    "null_profile": 42,
    "profile_csv_files": 42,
}
QUERIES_REQUIRING_ISSUE_DATE = ("load_raw_loans", "refresh_warehouse")


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    tables = {
        name: table.slice(0, 0) for name, table in books.generate_test_tables().items()
    }
    data_dir = books.write_tables(tmp_path_factory.mktemp("empty"), tables)
    return submit_checks(request, lambda name: QUERIES[name](spark, data_dir).collect())


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty_results, name):
    if name in QUERIES_REQUIRING_ISSUE_DATE:
        with pytest.raises(InputError, match="issue month"):
            empty_results[name].result()
    else:
        assert len(empty_results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
