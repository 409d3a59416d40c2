"""Ingestion queries over the tables in a data directory. Their output is written to a scratch directory."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.sql import literal
from loanbook.operators import sampling
from loanbook.operators.profiling import summarize_columns, profile_text_columns
from loanbook.plans.ingest.inference import (
    find_head_boundary,
    infer_types,
    scan_typed_csv,
)
from loanbook.plans.ingest.load import SEED, LoadSettings, load_raw, with_issue_date
from loanbook.plans.loans import maturity_cutoff, read_extract, read_records
from loanbook.schema import CSV_COLUMNS
from loanbook.sources import csv_files, folders
from loanbook.sources.scratch import create_scratch_dir
from loanbook.sources.tables import (
    Destination,
    publish_table,
    replace_table,
    table_path,
)

# A fixed load timestamp makes the loaded table reproducible.
REPEATABLE_LOAD = LoadSettings(loaded_at=datetime(2025, 7, 1))
PREVIEW_ROWS = 5


def scan_loan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived CSV records into columns, handling quotes, line breaks and ragged records."""
    return csv_files.parse_records(read_records(spark, data_dir))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived loan records to CSV files and read them with the declared schema."""
    return csv_files.scan_csv(
        spark, csv_files.restore_files(read_records(spark, data_dir))
    )


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived loan files to a table with inferred column types and summarize each column."""
    typed_records = scan_typed_csv(
        spark, csv_files.restore_files(read_records(spark, data_dir))
    )
    return summarize_columns(
        replace_table(typed_records, create_scratch_dir(spark, "typed"))
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the first records and count the later values that would fail to cast."""
    records = read_records(spark, data_dir)
    head_boundary = find_head_boundary(
        csv_files.filter_data_records(records), "record_id"
    )
    return infer_types(
        csv_files.parse_records(records),
        CSV_COLUMNS,
        f"record_id <= {literal(head_boundary)}",
    )


def load_raw_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table with a reproducible sample of the matured loans in the archived files."""
    source = csv_files.restore_files(read_records(spark, data_dir))
    return load_raw(spark, source, create_scratch_dir(spark, "raw"), REPEATABLE_LOAD)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 10% of the loans, rounded up. The sample is deterministic across clusters."""
    loans = read_extract(spark, data_dir).select(
        "row_no", "issue_d", "loan_amnt", "grade", "loan_status"
    )
    row_count = loans.count()
    return sampling.sample_exact(
        loans, math.ceil(row_count / 10), SEED, ["row_no"], row_count
    )


def matured_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw loans issued on or before the maturity cutoff, with their issue and cutoff dates."""
    loans = with_issue_date(read_extract(spark, data_dir))
    return loans.withColumn("cutoff_date", maturity_cutoff(loans)).filter(
        "issue_date <= cutoff_date"
    )


def preview_matured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matured loans in file order, with the cutoff date."""
    preview = matured_loans(spark, data_dir).orderBy("row_no").limit(PREVIEW_ROWS)
    return preview.select(
        "row_no",
        "issue_date",
        "cutoff_date",
        "loan_amnt",
        "int_rate",
        "grade",
        "loan_status",
    )


def publish_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extract to the configured destination (JSON Lines by default) and profile the published data."""
    destination = Destination.from_settings(spark) or Destination(
        "json", create_scratch_dir(spark, "copy")
    )
    if destination.location:
        folders.require_disjoint_paths(
            spark, table_path(data_dir, "loan_extract"), destination.location
        )
    return profile_text_columns(
        publish_table(read_extract(spark, data_dir), destination)
    )
