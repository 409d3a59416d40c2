"""History and audit queries over the loan loads in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.plans.history import loads, states
from loanbook.plans.history.lifetime import compute_lifetime_default_probabilities
from loanbook.plans.loans import read_extract, read_reports
from loanbook.sources.scratch import create_scratch_dir


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's risk status as validity periods, accounting for late-arriving and corrected reports."""
    return states.build_status_history(read_reports(spark, data_dir))


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month roll rates between risk statuses, by loan count and balance."""
    return states.compute_roll_rates(read_reports(spark, data_dir))


def month_end_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported loan count and balance by risk status as of each month end."""
    return states.compute_month_end_portfolio(read_reports(spark, data_dir))


def balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's balance change into new loans, repayments, charge-offs and adjustments."""
    return states.compute_balance_rollforward(read_reports(spark, data_dir))


def lifetime_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a current or delinquent loan eventually defaults, by risk tier."""
    return compute_lifetime_default_probabilities(read_reports(spark, data_dir))


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans added, removed, changed and unchanged in each load relative to the previous load."""
    return loads.summarize_load_changes(read_reports(spark, data_dir))


def incremental_skip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving loans and restatements that the incremental fact table skips in each load."""
    return loads.audit_skipped_reports(
        read_extract(spark, data_dir), read_reports(spark, data_dir)
    )


def stale_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure status and balance drift between the extract and the latest reports."""
    return states.compute_status_drift(
        read_extract(spark, data_dir), read_reports(spark, data_dir)
    )


def approx_loans_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct loans, per load and cumulatively."""
    return loads.estimate_distinct_loans(
        read_extract(spark, data_dir),
        read_reports(spark, data_dir),
        create_scratch_dir(spark, "sketches"),
    )
