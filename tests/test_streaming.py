"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
import re
from dataclasses import replace
from datetime import date, datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanbook.plans.history.states import parse_reports
from loanbook.plans.loans import (
    classify,
    read_extract,
    read_loans,
    read_reports,
    parse_loans,
)
from loanbook.plans.scoring.default_risk import prepare_default_dataset, learn_default
from loanbook.plans.scoring.predictors import with_predictors
from loanbook.sources.csv_files import stream_file_paths
from loanbook.streaming import loan_states, monitors
from loanbook.streaming.files import ingest_files
from loanbook.streaming.runner import STATE_SETTINGS, stream_reports
from tests import books
from tests.support import QUERIES, assert_matches_sql, assert_same_rows, select_from

JOBS = {
    "stream_latest_loan_state": lambda reports, extract, job_dir: loan_states.latest_states(
        reports, job_dir
    ),
    "stream_default_rate_by_grade": lambda reports, extract, job_dir: loan_states.default_rates(
        reports, job_dir
    ),
    "stream_new_defaults": loan_states.new_default_alerts,
    "stream_issuance_trend": lambda reports, extract, job_dir: monitors.issuance_trend(
        reports, job_dir
    ),
    "stream_quality_monitor": lambda reports, extract, job_dir: monitors.quality_monitor(
        reports, job_dir
    ),
}


def crash_in_next_batch(job, after_storing):
    """Run the job and simulate a crash before Spark commits its next micro-batch."""

    def fail_batch(updates_df, batch_id):
        if after_storing:
            job.apply(updates_df, batch_id)
        else:
            updates_df.count()
        raise OSError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        replace(job, apply=fail_batch).catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_data_and_restarts_do_not_change_result(
    spark, tmp_path, configure, name
):
    configure({"spark.sql.shuffle.partitions": "2"})
    tables = books.generate_test_tables()
    data_dir = books.write_tables(tmp_path / "data", tables)
    reports = tables["loan_loads"]
    arrival_order = random.Random(6).sample(range(len(reports)), len(reports))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def create_job():
        stream_df = stream_reports(spark, str(landing_dir), files_per_batch=1)
        return JOBS[name](
            stream_df, read_extract(spark, data_dir), str(tmp_path / "job")
        )

    assert create_job().catch_up().isEmpty()
    for i in range(3):
        pq.write_table(reports.take(arrival_order[i::4]), landing_dir / f"{i}.parquet")
    crash_in_next_batch(create_job(), after_storing=True)
    crash_in_next_batch(create_job(), after_storing=False)
    assert not create_job().catch_up().isEmpty()
    pq.write_table(reports.slice(0, 0), landing_dir / "empty.parquet")
    pq.write_table(
        reports.take(arrival_order[3::4] + arrival_order[:50]),
        landing_dir / "late.parquet",
    )
    assert_matches_sql(create_job().catch_up(), name, data_dir)
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)


@pytest.mark.parametrize(
    "name", ["stream_default_rate_by_grade", "stream_new_defaults"]
)
def test_incremental_batch_processes_only_updated_loans(
    spark, tmp_path, configure, name
):
    configure({"spark.sql.shuffle.partitions": "2"})
    initial_loans = [
        books.make_loan(dti=str(i), loan_status="Current") for i in range(500)
    ]

    def process_load(load_no, loans, extract_df):
        load_metadata = {"load_no": load_no, "reported_at": datetime(2025, load_no, 1)}
        rows = [
            {"report_id": 1_000 * load_no + i, **load_metadata, **fields}
            for i, fields in enumerate(loans)
        ]
        books.write_tables(
            tmp_path / "landing",
            {load_no: pa.Table.from_pylist(rows, books.REPORTS_SCHEMA)},
        )
        job = JOBS[name](
            stream_reports(spark, str(tmp_path / "landing")),
            extract_df,
            str(tmp_path / "job"),
        )
        query = job.start()
        query.awaitTermination()
        return query.lastProgress, job.result().collect()

    process_load(1, initial_loans, books.extract(spark, initial_loans))
    # Truncate the loan-level Parquet files so the next batch fails if it reads them.
    for path in (tmp_path / "job").rglob("*.parquet"):
        if pq.read_metadata(path).num_rows > 10:
            path.write_bytes(b"")
    progress, (row,) = process_load(
        2, [initial_loans[7] | {"loan_status": "Charged Off"}], None
    )
    assert progress.numInputRows == progress.stateOperators[0].numRowsUpdated == 1
    assert (
        row.report_id == 2_000
        if name == "stream_new_defaults"
        else row[:3] == ("B", 500, 1)
    )


def write_report_load(landing_dir, load_no, *reports):
    """Write one load of synthetic reports from (report_id, reported_at, loan field overrides) tuples."""
    rows = [
        {
            "report_id": report_id,
            "load_no": load_no,
            "reported_at": ts,
            **books.make_loan(**overrides),
        }
        for report_id, ts, overrides in reports
    ]
    books.write_tables(
        landing_dir, {load_no: pa.Table.from_pylist(rows, books.REPORTS_SCHEMA)}
    )


def default_rates_job(spark, base_dir):
    return loan_states.default_rates(
        stream_reports(spark, str(base_dir / "landing")), str(base_dir / "job")
    )


def test_stateful_udf_receives_only_key_and_payload_columns(spark, tmp_path):
    write_report_load(tmp_path / "landing", 1)
    plan = (
        default_rates_job(spark, tmp_path)
        .updates._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    (columns,) = re.findall(r"FlatMapGroupsInPandasWithState \w+\((.*?)\)", plan)
    assert len(columns.split(",")) == 2


def test_default_rates_preserve_malformed_grades_and_handle_ordering_edge_cases(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    # These grades are intentionally malformed.
    padded_grade = " A  B "
    escaped_grade = 'é"\\\n{}'
    june = datetime(2025, 6, 1)
    pre_epoch = datetime(1960, 1, 1)
    write_report_load(
        tmp_path / "landing",
        1,
        *[(9, june, {"dti": "1", "grade": padded_grade})] * 2,
        (2**62, june, {"dti": "2", "grade": None}),
        (-2, pre_epoch, {"dti": "3", "grade": escaped_grade}),
        (20, None, {"dti": "4", "grade": "G"}),
        (None, pre_epoch, {"dti": "4", "grade": "G"}),
        (-9, pre_epoch, {"dti": "4", "grade": ""}),
        (None, None, {"dti": None, "grade": "F", "loan_status": None}),
    )
    expected = [
        (grade, 1, 0, 0, 0.0) for grade in (padded_grade, None, escaped_grade, "", "F")
    ]
    assert_same_rows(default_rates_job(spark, tmp_path).catch_up(), expected)
    write_report_load(
        tmp_path / "landing",
        2,
        (10, june, {"dti": "1", "grade": None, "loan_status": "Charged Off"}),
        (2**62 + 1, june, {"dti": "2", "grade": ""}),
        (-3, pre_epoch, {"dti": "3", "grade": "G"}),
    )
    expected = [
        (None, 1, 1, 0, 1.0),
        (escaped_grade, 1, 0, 0, 0.0),
        ("", 2, 0, 0, 0.0),
        ("F", 1, 0, 0, 0.0),
    ]
    assert_same_rows(default_rates_job(spark, tmp_path).catch_up(), expected)


def test_default_rates_resume_from_state_stored_as_json_object(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})

    def seed_state(key, pdf_iter, state):
        state.update((0, 0, '{"grade":"B","risk_status":"paid"}'))
        yield pd.DataFrame({"grade": ["B"], "risk_status": ["paid"], "sign": [1]})

    write_report_load(
        tmp_path / "landing",
        1,
        *((i, datetime(2025, 1, 1), {"dti": str(i)}) for i in range(3)),
    )
    by_loan = (
        parse_reports(stream_reports(spark, str(tmp_path / "landing")))
        .select("loan_hash")
        .groupBy("loan_hash")
    )
    schemas = (
        "grade string, risk_status string, sign int",
        "time bigint, serial bigint, values string",
    )
    updates_df = by_loan.applyInPandasWithState(
        seed_state, *schemas, "update", "NoTimeout"
    )
    replace(default_rates_job(spark, tmp_path), updates=updates_df).catch_up()
    june = datetime(2025, 6, 1)
    write_report_load(
        tmp_path / "landing",
        2,
        (3, june, {"dti": "0"}),
        (4, june, {"dti": "1", "grade": "C"}),
    )
    assert_same_rows(
        default_rates_job(spark, tmp_path).catch_up(),
        [("B", 2, 0, 0, 0.0), ("C", 1, 0, 0, 0.0)],
    )


def test_new_loan_scores_match_batch_scoring_of_earliest_report(
    spark, data_root, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    data_dir = str(data_root / "sf0.01")
    model = learn_default(prepare_default_dataset(read_loans(spark, data_dir)))
    is_first = (
        "row_number() OVER (PARTITION BY loan_hash ORDER BY reported_at, report_id) = 1"
    )
    existing_hashes = {
        row[0] for row in select_from("extract_loans", "loan_hash", data_dir)
    }
    first_reports = select_from(
        "loan_reports",
        "loan_hash, report_id, credit_risk_tier",
        data_dir,
        f"true QUALIFY {is_first}",
    )
    features_df = with_predictors(
        classify(parse_loans(read_reports(spark, data_dir), "report_id")), "report_id"
    )
    batch_scores = dict(features_df.selectExpr("report_id", model.prediction).collect())
    expected = [
        (*report, batch_scores[report[1]])
        for report in first_reports
        if report[0] not in existing_hashes
    ]
    assert_same_rows(QUERIES["stream_score_new_loans"](spark, data_dir), expected, 1e-7)

    def create_job():
        stream_df = stream_reports(spark, str(tmp_path / "landing"))
        return loan_states.new_loan_scores(
            stream_df, read_extract(spark, data_dir), model, str(tmp_path / "job")
        )

    newest_first = pq.read_table(f"{data_dir}/loan_loads.parquet").sort_by(
        [("reported_at", "descending")]
    )
    books.write_tables(tmp_path / "landing", {"new": newest_first[:1_000]})
    crash_in_next_batch(create_job(), after_storing=True)
    books.write_tables(tmp_path / "landing", {"late": newest_first[900:]})
    assert_same_rows(create_job().catch_up(), expected)


def test_each_loan_file_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    books.write_loan_file(
        landing_dir / "first.csv",
        [books.make_loan(), books.make_loan(), books.make_loan(issue_d="unknown")],
    )

    def create_job():
        return ingest_files(
            stream_file_paths(spark, str(landing_dir), files_per_batch=1),
            str(tmp_path / "job"),
        )

    crash_in_next_batch(create_job(), after_storing=True)
    books.write_loan_file(
        landing_dir / "a+b 100%.csv",
        [books.make_loan(issue_d=None, loan_note="two\nlines")],
    )
    expected = [
        ("first.csv", 2, 1, 20_000.0, date(2015, 3, 1)),
        ("a+b 100%.csv", 0, 1, 0.0, None),
    ]
    for _ in range(2):
        assert_same_rows(create_job().catch_up(), expected)
