"""Test helpers for running the library's queries and comparing results."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from loanbook import plain_sql
from loanbook.cli import discover_queries
from loanbook.operators.skew import MAX_ROWS_PER_TASK_CONF

QUERIES = discover_queries()
TABLES = (
    "loan_extract",
    "loan_csv",
    "loan_loads",
    "legacy_facts",
    "legacy_borrowers",
    "legacy_credit_profiles",
    "legacy_products",
    "quality_rules",
)
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
# Make a few dozen rows exceed the per-task row limit and stay spread across multiple partitions.
SMALL_TASK_SETTINGS = {
    MAX_ROWS_PER_TASK_CONF: "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def submit_checks(request, check):
    """Run `check(name)` for every selected test that uses the calling fixture, and return the futures.

    Single-threaded query planning dominates runtime on small tables, so running queries concurrently is much faster.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in dependent_tests)
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, name) for name in names}


def run_sql(sql, data_dir):
    """Run a DuckDB query over `data_dir` and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def select_from(relation, columns, data_dir, where="true"):
    """Return rows from a reference SQL relation to use as independent ground truth."""
    return run_sql(
        f"SELECT {columns} FROM ({plain_sql.load_statement(relation)}) WHERE {where}",
        data_dir,
    )[1]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within `tolerance`."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def collect_sorted(rows):
        return sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=sort_key,
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, name, data_dir):
    """Assert that `result` has the same columns, types and rows as the reference SQL statement `name`."""
    expected_dtypes, expected_rows = run_sql(plain_sql.load_statement(name), data_dir)
    assert result.dtypes == expected_dtypes
    assert_same_rows(result, expected_rows)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(spark, job):
    """Run `job` and return the number of rows its tasks read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def count_shuffled_rows(df):
    """Execute `df` and return the total number of shuffle records written."""

    def count_records_written(node):
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return count_records_written(replanned_df._jdf.queryExecution().executedPlan())
