"""Run the streaming jobs over all available input in a data directory, writing to a temporary directory."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.regression import Regression
from loanbook.plans.loans import read_extract, read_loans, read_records
from loanbook.plans.scoring.default_risk import prepare_default_dataset, learn_default
from loanbook.sources.csv_files import stream_file_paths, restore_files
from loanbook.sources.scratch import create_scratch_dir
from loanbook.sources.tables import table_path
from loanbook.streaming import loan_states, monitors
from loanbook.streaming.files import ingest_files
from loanbook.streaming.runner import FILES_PER_BATCH, stream_reports


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each archived loan file exactly once, and summarize its loaded and rejected records."""
    landing_dir = restore_files(read_records(spark, data_dir))
    return ingest_files(
        stream_file_paths(spark, landing_dir, FILES_PER_BATCH),
        create_scratch_dir(spark, "stream"),
    ).catch_up()


def stream_latest_loan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's latest state from a stream of duplicate, late and corrected reports."""
    return loan_states.latest_states(
        _read_report_stream(spark, data_dir), create_scratch_dir(spark, "stream")
    ).catch_up()


def stream_default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default and delinquency metrics by grade, updating them as loans change status."""
    return loan_states.default_rates(
        _read_report_stream(spark, data_dir), create_scratch_dir(spark, "stream")
    ).catch_up()


def stream_new_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each loan in the extract that is newly reported as charged off."""
    book = read_extract(spark, data_dir)
    return loan_states.new_default_alerts(
        _read_report_stream(spark, data_dir), book, create_scratch_dir(spark, "stream")
    ).catch_up()


def stream_score_new_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default risk model, then score loans missing from the extract as their reports arrive."""
    model_path = create_scratch_dir(spark, "model")
    learn_default(
        prepare_default_dataset(read_loans(spark, data_dir), to_score="false")
    ).save(model_path)
    book = read_extract(spark, data_dir)
    model = Regression.load(spark, model_path)
    return loan_states.new_loan_scores(
        _read_report_stream(spark, data_dir),
        book,
        model,
        create_scratch_dir(spark, "stream"),
    ).catch_up()


def stream_issuance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running loan count and funded volume by issue month, counting each loan once."""
    return monitors.issuance_trend(
        _read_report_stream(spark, data_dir), create_scratch_dir(spark, "stream")
    ).catch_up()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations in the incoming reports by report date."""
    return monitors.quality_monitor(
        _read_report_stream(spark, data_dir), create_scratch_dir(spark, "stream")
    ).catch_up()


def _read_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_reports(spark, table_path(data_dir, "loan_loads"))
