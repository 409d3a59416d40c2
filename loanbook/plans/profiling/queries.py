"""Profiling queries over the loan extract and loan files in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import profiling, sketches
from loanbook.plans.loans import read_extract, read_loans, read_records
from loanbook.plans.profiling import audits
from loanbook.plans.profiling.explore import explore
from loanbook.plans.profiling.files import profile_files
from loanbook.schema import get_string_columns
from loanbook.sources.csv_files import restore_files
from loanbook.sources.scratch import create_scratch_dir

logger = logging.getLogger(__name__)

LABEL_COLUMNS = (
    "loan_status",
    "emp_length",
    "grade",
    "term",
    "purpose",
    "home_ownership",
    "zip_code",
    "emp_title",
)
SIZE_MEASURES = ("loan_amount", "annual_income", "dti", "revolving_balance")
PERCENTILES = (5, 25, 50, 75, 95, 99)
COMMON_EMPLOYER_SHARE = 0.002


def explore_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the head of the extract, then compare the status distributions of the head, matured loans and sample."""
    return explore(
        read_extract(spark, data_dir), create_scratch_dir(spark, "exploration")
    )["status_mix"]


def profile_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, nulls, status distribution, employment lengths and rates of the archived loan files."""
    profile = profile_files(spark, restore_files(read_records(spark, data_dir)))
    logger.info(
        "Inferred types: %s",
        dict(profile["column_types"].select("column_name", "inferred_type").collect()),
    )
    return profile["report"]


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's row count, column count and schema."""
    return profiling.table_shape(read_extract(spark, data_dir))


def employment_length_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw employment length with its parsed years and bucket."""
    return audits.audit_employment_mapping(read_extract(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and null rate of each column in the extract."""
    return profiling.null_profile(read_extract(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the distinct values of the categorical and free-text columns by frequency."""
    return profiling.value_counts(read_extract(spark, data_dir), LABEL_COLUMNS)


def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of interest rates with 30 equal-width bins."""
    return audits.rate_histogram(read_loans(spark, data_dir, "interest_rate"))


def rate_summary_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of the interest rate for each grade."""
    return audits.summarize_interest_rates(
        read_loans(spark, data_dir, "grade", "interest_rate")
    )


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize natural key collisions, including the size of the largest group."""
    return audits.key_collisions(read_extract(spark, data_dir))


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each column that staging silently casts to null."""
    return audits.audit_cast_failures(read_extract(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column to identify key, categorical and free-text columns."""
    raw = read_extract(spark, data_dir)
    return sketches.estimate_distinct_counts(raw, get_string_columns(raw))


def approx_quantiles_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of loan amount, income, debt-to-income and revolving balance for each grade."""
    loans = read_loans(spark, data_dir, "grade", *SIZE_MEASURES)
    return sketches.estimate_quantiles(loans, "grade", SIZE_MEASURES, PERCENTILES)


def approx_frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent job and employer titles, ignoring case and surrounding spaces."""
    titles = read_extract(spark, data_dir).selectExpr(
        "nullif(lower(trim(emp_title)), '') AS employer"
    )
    return sketches.find_frequent_values(
        titles, "employer", COMMON_EMPLOYER_SHARE
    ).toDF("employer", "loan_estimate")
