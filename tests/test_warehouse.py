"""Tests for loading, building, incrementally updating and validating the warehouse. All loans are synthetic."""

import re
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanbook.errors import InputError
from loanbook.operators import joins
from loanbook.plans import loans
from loanbook.plans.ingest.load import LoadSettings, load_raw, with_loaded_at
from loanbook.plans.profiling.explore import explore
from loanbook.plans.quality.rules import quarantine
from loanbook.plans.reports import ledger as ledgers
from loanbook.plans.reports.defaults import default_rates
from loanbook.plans.reports.ledger import with_measures
from loanbook.plans.warehouse import facts, models
from loanbook.plans.warehouse import refresh as refreshing
from loanbook.plans.warehouse.build import build, read_star
from loanbook.plans.warehouse.store import (
    FACT_TABLE,
    RAW_TABLE,
    STAGED_TABLE,
    Warehouse,
)
from loanbook.plans.warehouse.validate import list_violations, validate
from loanbook.sources import folders
from loanbook.sources.batches import COMMIT_MARKER
from loanbook.sources.tables import Destination
from tests import books
from tests.books import make_loan
from tests.support import (
    QUERIES,
    assert_same_rows,
    physical_plan,
    count_scanned_rows,
    count_shuffled_rows,
)

MATURED_LOANS = [
    make_loan(issue_d=month, dti=str(i))
    for i, month in enumerate(["Nov-2012", "Dec-2013"] * 20)
]
MATURED_LOANS += [make_loan(issue_d="Dec-2013")] * 3
SOURCE_LOANS = [
    *MATURED_LOANS,
    make_loan(issue_d="Jan-2014"),
    make_loan(issue_d="Dec-2018"),
    make_loan(issue_d="2013-01"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"), "tested")


@pytest.fixture
def source(tmp_path):
    books.write_loan_file(tmp_path / "files" / "loans.csv", SOURCE_LOANS)
    return str(tmp_path / "files")


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def failures(report_df):
    return {
        row.check_name: row.failures
        for row in report_df.collect()
        if row.status == "fail"
    }


def test_loan_ids_are_unique_and_independent_of_row_order(spark, either_route):
    records = [make_loan()] * 56 + [
        make_loan(grade=grade) for grade in (None, "", "a", "Z")
    ]
    raw_dfs = (
        books.extract(spark, rows).drop("row_no") for rows in (records, records[::-1])
    )
    id_dfs = [models.stg_loans(raw_df).select("loan_id", "grade") for raw_df in raw_dfs]
    assert id_dfs[0].select("loan_id").distinct().count() == 60
    assert_same_rows(*id_dfs)


def test_filter_preserves_loan_ids_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(loans, "MAX_BROADCAST_HASHES", 1)
    raw_df = books.extract(
        spark, [make_loan(grade=grade, dti=dti) for grade in "ABCC" for dti in "12"]
    )
    subset_df = loans.filter_loans_with_keys(raw_df, "grade = 'C'", "grade").select(
        "loan_id"
    )
    assert "Broadcast" not in physical_plan(subset_df)
    assert_same_rows(
        subset_df, models.stg_loans(raw_df).filter("grade = 'C'").select("loan_id")
    )


def test_marts_use_one_shuffle_and_no_joins(spark, data_root):
    staged_df = models.stg_loans(loans.read_extract(spark, str(data_root / "sf0.001")))
    for model in (*models.LOAN_DIMENSIONS, models.fct_loans):
        plan = physical_plan(model(staged_df))
        assert plan.count("Exchange") == 1 and "Join" not in plan


def test_staging_shuffles_only_rows_with_duplicate_hashes(
    spark, warehouse, monkeypatch
):
    tables = {}
    original_materialize = Warehouse.materialize_table

    def materialize_spy(self, table, df):
        tables[table] = df
        return original_materialize(self, table, df)

    monkeypatch.setattr(Warehouse, "materialize_table", materialize_spy)
    build(
        warehouse,
        books.extract(spark, [make_loan(dti=str(i)) for i in (*range(50), 7, 7)]),
    )
    assert warehouse.read(STAGED_TABLE).select("loan_id").distinct().count() == 52
    assert count_shuffled_rows(tables[STAGED_TABLE]) == 3


@pytest.mark.parametrize("max_hashes", [1, 100])
def test_count_first_produces_same_loan_ids(
    spark, either_route, monkeypatch, max_hashes
):
    monkeypatch.setattr(loans, "MAX_BROADCAST_HASHES", max_hashes)
    records = [make_loan(grade=grade) for grade in (None, "", "B", "A") * 8] + [
        make_loan(dti=dti) for dti in (None, None, "", "1")
    ]
    # Different field values that concatenate to the same hash input.
    records += [
        make_loan(emp_title="a-b", title="c"),
        make_loan(emp_title="a", title="b-c"),
    ]
    raw_df = books.extract(spark, records)
    assert_same_rows(
        loans.with_loan_keys(raw_df, count_first=True), loans.with_loan_keys(raw_df)
    )


@pytest.mark.parametrize("codec, expected", [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, warehouse, configure, codec, expected
):
    configure({"spark.sql.parquet.compression.codec": codec} if codec else {})
    build(warehouse, books.extract(spark, [make_loan(int_rate="61%")]))
    list_violations(warehouse)
    footers = (pq.read_metadata(path) for path in get_file_mtimes(warehouse.root))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {expected}


def test_report_uses_single_scan_with_column_pruning(spark, data_root, monkeypatch):
    plans = []
    original_checkpoint = ledgers.checkpoint
    monkeypatch.setattr(
        ledgers,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or original_checkpoint(df),
    )
    report_df = default_rates(
        with_measures(loans.read_loans(spark, str(data_root / "sf0.001"))), by=["state"]
    )
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*?)>", "".join([*plans, physical_plan(report_df)])
    )
    assert read_schemas == ["addr_state:string,loan_status:string,issue_d:string"]


def test_star_join_shuffles_each_table_once(spark, warehouse, configure):
    build(warehouse, books.extract(spark, SOURCE_LOANS))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        physical_plan(read_star(warehouse, *models.DIMENSION_KEYS)).count("Exchange")
        == 4
    )


def test_declared_schemas_match_model_output(spark):
    staged_df = models.stg_loans(books.extract(spark, [make_loan()]))
    for model in (
        models.STAGING,
        *models.INTERMEDIATE_MODELS,
        *models.LOAN_DIMENSIONS,
        models.fct_loans,
    ):
        assert ", ".join(map(" ".join, model(staged_df).dtypes)) == model.schema


def test_load_includes_cutoff_month_and_publishes_stored_rows(spark, source, tmp_path):
    destination = Destination("json", str(tmp_path / "copy"))
    started_at = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    stored_df = load_raw(
        spark,
        source,
        str(tmp_path / "raw"),
        LoadSettings(sample_size=None, destination=destination),
    )
    assert_same_rows(
        stored_df.select("issue_d", "dti"),
        [(loan["issue_d"], loan["dti"]) for loan in MATURED_LOANS],
    )
    ((loaded_at,),) = stored_df.select("_loaded_at").distinct().collect()
    assert started_at <= loaded_at <= datetime.now(UTC).replace(tzinfo=None)
    assert_same_rows(
        spark.read.schema(stored_df.schema).json(destination.location), stored_df
    )


def test_sample_depends_on_seed_not_row_order_or_file_layout(
    spark, source, tmp_path, either_route
):
    for i in range(3):
        books.write_loan_file(tmp_path / "split" / f"{i}.csv", SOURCE_LOANS[i::3][::-1])

    def load_sample(source_dir, seed):
        stored_df = load_raw(
            spark,
            source_dir,
            str(tmp_path / "raw"),
            LoadSettings(sample_size=10, seed=seed),
        )
        return sorted(row.dti for row in stored_df.collect())

    baseline = load_sample(source, 1)
    assert len(baseline) == 10 and baseline == load_sample(
        str(tmp_path / "split"), 1
    ) != load_sample(source, 2)


def test_loaded_at_is_converted_to_utc(spark):
    local_noon = datetime(2025, 7, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert with_loaded_at(spark.range(1), local_noon).first()["_loaded_at"] == datetime(
        2025, 7, 1, 10
    )


def test_invalid_load_does_not_overwrite_target(spark, source, tmp_path):
    target = str(tmp_path / "raw")
    load_raw(spark, source, target)
    original_mtimes = get_file_mtimes(target)
    books.write_loan_file(tmp_path / "undated.csv", [make_loan(issue_d="soon")])
    for bad_source in ("absent.csv", "undated.csv"):
        with pytest.raises(InputError):
            load_raw(spark, str(tmp_path / bad_source), target)
    with pytest.raises(InputError, match="would destroy"):
        load_raw(spark, source, str(tmp_path))
    with pytest.raises(InputError, match="would destroy"):
        load_raw(
            spark, source, target, LoadSettings(destination=Destination("json", target))
        )
    assert get_file_mtimes(target) == original_mtimes


def test_build_registers_tables_and_views(spark, warehouse):
    raw_df = books.extract(spark, SOURCE_LOANS)
    build(warehouse, raw_df)
    staged_df = models.stg_loans(raw_df)
    assert_same_rows(spark.table("tested.stg_loans"), staged_df)
    assert_same_rows(spark.table("tested.dim_date"), models.dim_date(staged_df))
    for model in (
        *models.INTERMEDIATE_MODELS,
        *models.LOAN_DIMENSIONS,
        models.fct_loans,
    ):
        assert_same_rows(spark.table(f"tested.{model.name}"), model(staged_df))


def test_build_error_lists_missing_columns(spark, warehouse):
    with pytest.raises(InputError, match="grade, dti"):
        build(warehouse, books.extract(spark, SOURCE_LOANS).drop("grade", "dti"))
    with pytest.raises(InputError, match="has no table"):
        validate(warehouse)


def test_build_appends_only_newer_months_to_fact_unless_full_refresh(spark, warehouse):
    def get_stored_months():
        return sorted(
            str(row.issue_date)[:7] for row in spark.table("tested.fct_loans").collect()
        )

    build(
        warehouse,
        books.extract(spark, [make_loan(issue_d="Nov-2013"), make_loan(issue_d=None)]),
    )
    original_mtimes = get_file_mtimes(Path(warehouse.root, FACT_TABLE))
    months = ("Oct-2013", "Nov-2013", "Dec-2013", None)
    second_batch_df = books.extract(
        spark, [make_loan(issue_d=month, dti="1") for month in months]
    )
    for _ in range(2):
        build(warehouse, second_batch_df)
        assert get_stored_months() == ["2013-11", "2013-12", "None"]
    assert warehouse.fact.batches() == [0, 1]
    assert (
        original_mtimes.items()
        < get_file_mtimes(Path(warehouse.root, FACT_TABLE)).items()
    )
    orphan_counts = {
        f"relationships_fct_loans_{key}": 2 for key in models.DIMENSION_KEYS.values()
    }
    assert failures(validate(warehouse)) == orphan_counts

    build(warehouse, second_batch_df, full_refresh=True)
    assert get_stored_months() == ["2013-10", "2013-11", "2013-12", "None"]
    assert failures(validate(warehouse)) == {}


def test_extend_fact_appends_all_dated_loans_when_watermark_is_null(spark, tmp_path):
    table = facts.open_append_only_fact(spark, str(tmp_path))
    for months in ([None], ["Jan-2001", "never"]):
        raw_df = books.extract(spark, [make_loan(issue_d=month) for month in months])
        facts.extend_fact(table, models.fct_loans(models.stg_loans(raw_df)))
    assert_same_rows(table.read().select("issue_year"), [(None,), (2001,)])


def test_extend_fact_scans_only_latest_year_partition(spark, tmp_path):
    table = facts.open_append_only_fact(spark, str(tmp_path))

    def append_months(*months):
        raw_df = books.extract(spark, [make_loan(issue_d=month) for month in months])
        facts.extend_fact(table, models.fct_loans(models.stg_loans(raw_df)))

    append_months(*["Dec-0999", "Dec-2012", None] * 10, "Jan-2013", "Feb-2013")
    assert (
        count_scanned_rows(spark, lambda: append_months("Feb-2013", "Mar-2013", None))
        == 2
    )
    assert_same_rows(table.read_last().select("issue_date"), [(datetime(2013, 3, 1),)])


def test_validation_does_not_modify_tables(spark, warehouse, tmp_path):
    build(
        warehouse,
        books.extract(
            spark,
            [make_loan(), make_loan(int_rate="61%"), make_loan(funded_amnt="10001")],
        ),
    )
    original_mtimes = get_file_mtimes(warehouse.root)
    report_df = validate(warehouse, str(tmp_path / "report"))
    assert failures(report_df) == {
        "assert_interest_rate_in_valid_range": 1,
        "assert_funded_not_exceeds_loan_amount": 1,
    }
    assert (
        report_df.count() == 17 and get_file_mtimes(warehouse.root) == original_mtimes
    )


def test_validation_scans_each_table_once(spark, warehouse):
    build(warehouse, books.extract(spark, SOURCE_LOANS))
    assert count_scanned_rows(spark, lambda: validate(warehouse)) == 5 * len(
        SOURCE_LOANS
    )


def test_list_violations_returns_rows_for_failed_checks(spark, warehouse):
    build(warehouse, books.extract(spark, [make_loan(dti="1")]))
    invalid_loans = [
        make_loan(int_rate="61%", funded_amnt="10001"),
        make_loan(loan_status="Issued"),
        make_loan(loan_status="Issued"),
    ]
    build(warehouse, books.extract(spark, invalid_loans))
    expected = [
        *(
            (f"relationships_fct_loans_{key}", "md5", 1, None, None)
            for key in models.DIMENSION_KEYS.values()
        ),
        ("accepted_values_stg_loans_loan_status", "Issued", 2, None, None),
        ("assert_funded_not_exceeds_loan_amount", None, 1, 10_001.0, None),
        ("assert_interest_rate_in_valid_range", None, 1, None, 61.0),
    ]
    value_expr = "if(failed_value = md5(loan_id), 'md5', failed_value)"
    violations_df = list_violations(warehouse).selectExpr(
        "check_name", value_expr, "n_records", "funded_amount", "interest_rate"
    )
    assert_same_rows(violations_df, expected)
    assert failures(validate(warehouse)) == {name: 1 for name, *_ in expected}


def test_list_violations_scans_fact_twice_and_other_tables_once(spark, warehouse):
    records = [make_loan(dti=str(i)) for i in range(99)] + [
        make_loan(loan_amnt=None, loan_status="Issued")
    ]
    build(warehouse, books.extract(spark, records))
    assert count_scanned_rows(spark, lambda: list_violations(warehouse)) == 6 * len(
        records
    )


def test_list_violations_handles_duplicate_and_null_ids(spark, warehouse, either_route):
    build(warehouse, books.extract(spark, []))
    assert list_violations(warehouse).isEmpty()
    # Use each loan's title as its ID to inject duplicate and null IDs.
    records = [
        make_loan(title="twice"),
        make_loan(title="twice", int_rate="61%"),
        make_loan(title="", loan_status=""),
    ]
    records += (
        [make_loan(title="copy", loan_amnt=None)] * 3
        + [make_loan(title=None, loan_status="")] * 2
        + [make_loan(title="sound")]
    )
    staged_df = models.stg_loans(books.extract(spark, records))
    staged_df = warehouse.materialize_table(
        STAGED_TABLE, staged_df.withColumn("loan_id", staged_df.title)
    )
    for model in models.LOAN_DIMENSIONS:
        warehouse.materialize_table(
            model.name, model(staged_df.filter("loan_id IS DISTINCT FROM 'twice'"))
        )
    warehouse.fact.replace(facts.with_issue_year(models.fct_loans(staged_df)))

    expected = [
        ("accepted_values_stg_loans_loan_status", None, "", 3),
        ("assert_interest_rate_in_valid_range", "twice", None, 1),
        *[
            (f"relationships_fct_loans_{key}", "twice", "md5", 1)
            for key in models.DIMENSION_KEYS.values()
        ]
        * 2,
    ]
    for model in ("stg_loans", "fct_loans"):
        expected += [
            (f"unique_{model}_loan_id", None, "twice", 2),
            (f"unique_{model}_loan_id", None, "copy", 3),
        ]
        expected += [(f"not_null_{model}_loan_id", None, None, 1)] * 2
        expected += [(f"not_null_{model}_loan_amount", "copy", None, 1)] * 3
    value_expr = "if(failed_value = md5(loan_id), 'md5', failed_value)"
    assert_same_rows(
        list_violations(warehouse).selectExpr(
            "check_name", "loan_id", value_expr, "n_records"
        ),
        expected,
    )


def test_skewed_dimension_key_bypasses_shuffle_join(
    spark, warehouse, small_tasks, monkeypatch
):
    build(warehouse, books.extract(spark, MATURED_LOANS))
    fact_df = models.fct_loans(warehouse.read(STAGED_TABLE))
    # Give every loan the same invalid product_id to skew the join key.
    warehouse.fact.replace(
        facts.with_issue_year(fact_df.withColumn("product_id", fact_df.risk_status))
    )
    split_calls, original_split = [], joins.by_heat
    monkeypatch.setattr(
        joins,
        "by_heat",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    violations_df = list_violations(warehouse).select("check_name", "failed_value")
    assert_same_rows(
        violations_df,
        [("relationships_fct_loans_product_id", "paid")] * len(MATURED_LOANS),
    )
    assert split_calls


@contextmanager
def stopped_before_the_commit(monkeypatch):
    original_create_file = folders.create_file

    def fail_on_commit_marker(spark, path, *content):
        if COMMIT_MARKER in path:
            raise OSError("stopped")
        original_create_file(spark, path, *content)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(folders, "create_file", fail_on_commit_marker)
        yield


@pytest.mark.parametrize("full_refresh", [False, True])
def test_uncommitted_fact_write_is_not_visible_to_api_or_sql(
    spark, warehouse, monkeypatch, full_refresh
):
    raw_df = books.extract(spark, MATURED_LOANS)
    build(warehouse, raw_df)
    committed_rows = warehouse.read(FACT_TABLE).drop("issue_year").collect()
    with stopped_before_the_commit(monkeypatch):
        build(warehouse, books.extract(spark, SOURCE_LOANS), full_refresh)
    assert_same_rows(spark.table("tested.fct_loans"), committed_rows)
    build(warehouse, raw_df)
    assert_same_rows(spark.table("tested.fct_loans"), committed_rows)
    assert_same_rows(warehouse.read(FACT_TABLE).drop("issue_year"), committed_rows)


@pytest.mark.parametrize(
    "name", ["publish_raw_table", "load_raw_loans", "refresh_warehouse"]
)
def test_jobs_publish_to_destination_from_session_config(
    spark, data_root, tmp_path, configure, name
):
    configure(
        {
            "spark.loanbook.publish.location": str(tmp_path / "copy"),
            "spark.loanbook.publish.format": "orc",
        }
    )
    QUERIES[name](spark, str(data_root / "sf0.001"))
    assert spark.read.orc(str(tmp_path / "copy")).count() > 50


def test_input_error_is_not_retried(warehouse, tmp_path, caplog):
    with pytest.raises(InputError):
        refreshing.refresh(warehouse, str(tmp_path / "mistyped"), retry_delay_seconds=0)
    assert "retry" not in caplog.text


def test_refresh_can_be_rerun_after_interrupted_fact_write(
    warehouse, source, monkeypatch
):
    with stopped_before_the_commit(monkeypatch):
        refreshing.refresh(warehouse, source, retries=0)
    for _ in range(2):
        report_df = refreshing.refresh(warehouse, source)
        assert_same_rows(
            report_df.select("model_rows", "status"),
            [(len(MATURED_LOANS), "pass")] * 17,
        )
    assert warehouse.read(RAW_TABLE).count() == len(MATURED_LOANS)


@pytest.mark.parametrize(
    ("build_failures", "last_stages"), [(2, ["validate"]), (3, ["gave up"])]
)
def test_failed_stage_is_retried_at_most_twice(
    warehouse, monkeypatch, build_failures, last_stages
):
    stages = []

    def flaky_build(*_):
        stages.append("build")
        if stages.count("build") <= build_failures:
            raise OSError("lost the cluster")

    monkeypatch.setattr(refreshing, "load_raw", lambda *_: stages.append("load"))
    monkeypatch.setattr(refreshing, "build", flaky_build)
    monkeypatch.setattr(refreshing, "validate", lambda *_: stages.append("validate"))
    try:
        refreshing.refresh(warehouse, "files", retry_delay_seconds=0)
    except OSError:
        stages.append("gave up")
    assert stages == ["load", "build", "build", "build", *last_stages]


def test_write_by_year_enables_partition_pruning_and_sorts_by_date(
    spark, data_root, tmp_path
):
    fact_df = models.fct_loans(
        models.stg_loans(loans.read_extract(spark, str(data_root / "sf0.001")))
    )
    stored_df = facts.write_by_year(fact_df, str(tmp_path))
    assert "PartitionFilters: [isnotnull(issue_year" in physical_plan(
        stored_df.filter("issue_year = 2019")
    )
    files = list(tmp_path.glob("issue_year=2*/*.parquet"))
    dates_per_file = [
        pq.ParquetFile(path).read()["issue_date"].to_pylist() for path in files
    ]
    assert files and all(dates == sorted(dates) for dates in dates_per_file)


def test_every_loan_is_either_clean_or_quarantined(spark, tmp_path):
    quarantine(books.extract(spark, SOURCE_LOANS), str(tmp_path))
    raw_df = books.extract(
        spark,
        [
            make_loan(),
            make_loan(loan_status=None, int_rate="n/a"),
            make_loan(funded_amnt=None),
        ],
    )
    clean_df, quarantined_df = quarantine(raw_df, str(tmp_path))
    assert_same_rows(clean_df.select("row_no", "interest_rate"), [(1, 12.0), (3, 12.0)])
    assert_same_rows(
        quarantined_df.select("row_no", "int_rate", "reasons"),
        [(2, "n/a", "missing_status,missing_rate")],
    )


def test_explore_profiles_only_head_rows(spark, tmp_path, either_route):
    records = [
        make_loan(issue_d="Dec-2024", loan_status="Current", emp_length="1 year")
    ] * 30 + [make_loan()] * 70
    results = explore(
        books.extract(spark, records), str(tmp_path), head_rows=25, sample_size=40
    )
    expected = [
        ("head", "Current", 25),
        ("matured", "Fully Paid", 70),
        ("sample", "Fully Paid", 40),
    ]
    assert_same_rows(results["status_mix"], [(*row, 1.0, 1) for row in expected])
    assert_same_rows(results["head_employment_lengths"], [("1 year",)])
    assert results["head_shape"].first()[:2] == (25, 42)
    assert str(results["maturity"].first().cutoff) == "2019-12-01"
    assert {path.name for path in tmp_path.iterdir()} == set(results)
