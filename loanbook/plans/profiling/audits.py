"""Audits of the staging input: key collisions, cast failures and the interest rate distribution."""

from pyspark.sql import DataFrame

from loanbook.functions.hashing import LOAN_HASH
from loanbook.functions.risk import employment_bucket, employment_years
from loanbook.functions.sql import literal, named
from loanbook.operators.profiling import describe_by, distinct_values, histogram
from loanbook.plans.loans import STAGING_EXPRS
from loanbook.schema import LOAN_COLUMNS

RATE_BINS = 30


def key_collisions(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of natural key collisions, including the size of the largest group."""
    key_counts = raw.groupBy(*named(loan_hash=f"unhex({LOAN_HASH})")).agg(
        *named(size="count(*)")
    )
    return key_counts.select(
        *named(
            row_count="coalesce(sum(size), 0)",
            distinct_keys="count(*)",
            repeated_keys="count_if(size > 1)",
            colliding_rows="coalesce(sum(size) FILTER (WHERE size > 1), 0)",
            largest_group="coalesce(max(size), 0)",
        )
    )


def audit_cast_failures(raw: DataFrame) -> DataFrame:
    """Count the null, parsed and unparseable values in each typed column, and report its most frequent failure."""
    typed_columns = [column for column in LOAN_COLUMNS if column.kind != "text"]
    # Map all parsed values to one placeholder, so only unparseable values are counted individually.
    outcome_exprs = (
        f"if({STAGING_EXPRS[column.staged]} IS NULL, concat('!', {column.raw}), 'parsed')"
        for column in typed_columns
    )
    outcomes = raw.selectExpr(f"array({', '.join(outcome_exprs)}) AS outcomes")
    zero_counts = raw.sparkSession.range(
        0, len(typed_columns), numPartitions=1
    ).selectExpr("int(id)", "NULL", "0L")
    # With a non-outer explode, Catalyst would evaluate the array two more times to check that it is not empty.
    counts = (
        outcomes.selectExpr("posexplode_outer(outcomes) AS (place, outcome)")
        .groupBy("place", "outcome")
        .count()
    )
    column_names = ", ".join(literal(column.raw) for column in typed_columns)
    return (
        counts.union(zero_counts)
        .groupBy(*named(column_name=f"elt(place + 1, {column_names})"))
        .agg(
            *named(
                null_count="sum(if(outcome IS NULL, count, 0))",
                parsed_count="sum(if(outcome = 'parsed', count, 0))",
                failed_count="sum(if(outcome != 'parsed', count, 0))",
                top_failed_value="min_by(substr(outcome, 2), struct(-count, outcome)) FILTER (WHERE outcome != 'parsed')",
            )
        )
    )


def audit_employment_mapping(raw: DataFrame) -> DataFrame:
    """Map each distinct employment length to its years and bucket, to review the rules against actual values."""
    derived_columns = named(
        years=employment_years("emp_length"), bucket=employment_bucket("emp_length")
    )
    return distinct_values(raw, "emp_length").select("emp_length", *derived_columns)


def rate_histogram(loans: DataFrame, bins: int = RATE_BINS) -> DataFrame:
    """Count loans in equal-width interest rate bins, including outliers."""
    return histogram(loans, "interest_rate", bins).withColumnRenamed(
        "row_count", "loan_count"
    )


def summarize_interest_rates(loans: DataFrame) -> DataFrame:
    """Compute summary statistics and exact quartiles of the interest rate for each grade."""
    renames = {
        "count": "rate_count",
        **{name: f"{name}_rate" for name in ("mean", "stddev", "min", "max")},
    }
    return describe_by(loans, "grade", "interest_rate").withColumnsRenamed(renames)
