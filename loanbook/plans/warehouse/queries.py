"""Warehouse jobs that read the tables in a data directory and write any output to a temporary directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanbook.plans.ingest.queries import REPEATABLE_LOAD
from loanbook.plans.loans import (
    deduplicate_reports,
    read_extract,
    read_loans,
    read_records,
    read_reports,
    with_loan_keys,
)
from loanbook.plans.warehouse import facts, models
from loanbook.plans.warehouse.build import build, read_star
from loanbook.plans.warehouse.dashboard import publish_dashboard
from loanbook.plans.warehouse.refresh import refresh
from loanbook.plans.warehouse.store import RAW_TABLE, Warehouse
from loanbook.plans.warehouse.validate import list_violations, validate
from loanbook.running import run_concurrently
from loanbook.sources.csv_files import restore_files
from loanbook.sources.scratch import create_scratch_dir
from loanbook.sources.tables import replace_table


def loan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a unique, deterministic key for each loan. The source has no id, and natural keys can collide."""
    return with_loan_keys(read_extract(spark, data_dir)).select(
        "row_no", "loan_hash", "collision_rank", "loan_id"
    )


def stg_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw loans: cast and rename columns and assign keys."""
    return models.stg_loans(read_extract(spark, data_dir))


def int_loan_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each loan's status label to five flags and a risk status."""
    return models.int_loan_status_flags(stg_loans(spark, data_dir))


def int_borrower_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employment length in years and its dashboard bucket for each loan."""
    return models.int_borrower_employment(stg_loans(spark, data_dir))


def int_borrower_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's credit risk tier, debt-to-income bucket and utilization bucket."""
    return models.int_borrower_risk_metrics(stg_loans(spark, data_dir))


def dim_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borrower dimension: location, housing, income and employment for each loan."""
    return models.dim_borrowers(stg_loans(spark, data_dir))


def dim_credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the credit profile dimension: grades and risk buckets for each loan."""
    return models.dim_credit_profile(stg_loans(spark, data_dir))


def dim_loan_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: term, purpose, title and application type for each loan."""
    return models.dim_loan_product(stg_loans(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: date parts and labels for each distinct issue month."""
    return models.dim_date(read_loans(spark, data_dir, "issue_date"))


def fct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full loan fact table: dimension keys, measures, flags and risk status."""
    return models.fct_loans(stg_loans(spark, data_dir))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the extract and return the stored fact table joined to its dimensions."""
    return read_star(
        _build_from_extract(spark, data_dir), *models.DIMENSION_KEYS, "dim_date"
    ).selectExpr(
        "loan_id",
        "loan_amount",
        "interest_rate",
        "is_default",
        "risk_status",
        "state",
        "employment_length_bucket",
        "grade",
        "credit_risk_tier",
        "dti_bucket",
        "term_months",
        "purpose",
        "year_month",
    )


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the extract and run the standard data quality checks."""
    return validate(_build_from_extract(spark, data_dir))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived loan files, build the warehouse and return the data quality report."""
    source = restore_files(read_records(spark, data_dir))
    return refresh(
        Warehouse.temporary(spark), source, REPEATABLE_LOAD, retry_delay_seconds=1
    )


def rerun_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a rebuild in which the latest load overwrites the raw table, orphaning older fact rows."""
    return validate(_rebuild_from_latest_load(spark, data_dir))


def warehouse_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing rows and values for every violation that `rerun_warehouse` counts."""
    return list_violations(_rebuild_from_latest_load(spark, data_dir))


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the extract, publish the dashboard tables and return the per-grade table."""
    return publish_dashboard(_build_from_extract(spark, data_dir))[
        "loss_and_return_by_grade"
    ]


def write_partitioned_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by issue year and return a summary of each partition."""
    return facts.summarize_year_partitions(
        facts.write_by_year(
            fct_loans(spark, data_dir), create_scratch_dir(spark, "fact")
        )
    )


def refresh_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the loans issued after the high-water mark from each load and return the fact table."""
    table = facts.open_append_only_fact(
        spark, create_scratch_dir(spark, "fact"), facts.LOADED_FACT_SCHEMA
    )
    _apply_each_load(spark, data_dir, partial(facts.extend_fact, table))
    return table.read().drop("issue_year")


def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load on `loan_id`, including status changes and late-arriving loans, and return the fact table."""
    table = facts.open_upsert_fact(
        spark, create_scratch_dir(spark, "fact"), facts.LOADED_FACT_SCHEMA
    )
    _apply_each_load(spark, data_dir, table.merge)
    return table.read()


def _apply_each_load(
    spark: SparkSession, data_dir: str, apply_load: Callable[[DataFrame], None]
) -> None:
    """Apply the fact rows of the extract, then of each load. The loads are staged while the extract is written."""
    steps = {
        "extract": lambda: apply_load(
            models.fct_loans(stg_loans(spark, data_dir), "0 AS load_no")
        ),
        "loads": lambda: facts.split_facts_by_load(read_reports(spark, data_dir)),
    }
    for load_df in run_concurrently(spark, steps)["loads"]:
        apply_load(load_df)


def _build_from_extract(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    build(warehouse, read_extract(spark, data_dir))
    return warehouse


def _rebuild_from_latest_load(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _build_from_extract(spark, data_dir)
    reports = read_reports(spark, data_dir)
    latest_load_df = reports.filter(
        reports.load_no == reports.selectExpr("max(load_no)").scalar()
    )
    build(
        warehouse,
        replace_table(deduplicate_reports(latest_load_df), warehouse.path(RAW_TABLE)),
    )
    return warehouse
