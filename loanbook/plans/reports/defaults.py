"""Default rates computed from additive measures. The denominator includes loans of every status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanbook.functions.risk import SUB_GRADES
from loanbook.functions.sql import literal, named, is_in
from loanbook.operators.ordered import with_running_totals
from loanbook.operators.statistics import pool_adjacent_violators
from loanbook.plans.loans import filter_matured, with_maturity
from loanbook.plans.reports.ledger import (
    DEFAULT_RATE,
    aggregate_monthly_measures,
    total,
    aggregate_measures,
)
from loanbook.sources.scratch import checkpoint
from loanbook.sources.tables import create_small_df

SEGMENT_ATTRIBUTES = (
    "credit_risk_tier",
    "dti_bucket",
    "employment_length_bucket",
    "term_months",
    "purpose",
)

_COUNT_COLUMNS = ("loan_count", "default_count")
_DEFAULT_RATE_EXPRS = (*_COUNT_COLUMNS, f"{DEFAULT_RATE} AS default_rate")


def default_rates(measured: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the loan count, default count and default rate of matured loans in each group."""
    return aggregate_measures(
        filter_matured(aggregate_monthly_measures(measured, by, _COUNT_COLUMNS)), *by
    ).selectExpr(*by, *_DEFAULT_RATE_EXPRS)


def compute_maturity_bias(measured: DataFrame) -> DataFrame:
    """Compare matured and recent loans. Recent loans are mostly still current, so they understate defaults."""
    monthly = aggregate_monthly_measures(
        measured, [], [*_COUNT_COLUMNS, "current_count"]
    )
    cohorts = aggregate_measures(with_maturity(monthly), "is_matured").filter(
        "is_matured IS NOT NULL"
    )
    return cohorts.selectExpr(
        "if(is_matured, 'matured', 'recent') AS cohort",
        *_DEFAULT_RATE_EXPRS,
        "current_count / loan_count AS current_share",
    )


def compute_segment_totals(
    measured: DataFrame, attributes: Sequence[str] = SEGMENT_ATTRIBUTES
) -> DataFrame:
    """Compute default rates of matured loans for every grouping set of `attributes`, labeled in `grouped_by`.

    The input is pre-aggregated so that the cube does not replicate individual loans for each grouping set.
    """
    grouping_labels = ", ".join(
        f"if(grouping({name}) = 0, {literal(name)}, NULL)" for name in attributes
    )
    sum_exprs = {
        measure: total(measure)
        for measure in ("loan_count", "default_count", "funded_volume")
    }
    preaggregated = aggregate_measures(
        filter_matured(
            aggregate_monthly_measures(measured, attributes, list(sum_exprs))
        ),
        *attributes,
    )
    cube = preaggregated.cube(*attributes).agg(
        *named(subset=f"concat_ws(',', {grouping_labels})", **sum_exprs)
    )
    return cube.selectExpr(
        "if(subset = '', 'all', subset) AS grouped_by",
        *attributes,
        *_DEFAULT_RATE_EXPRS,
        "funded_volume",
    )


def compute_default_rates_by_local_income(measured: DataFrame) -> DataFrame:
    """Compute default rates of matured loans by the borrower's income decile within their ZIP code."""
    matured = filter_matured(measured).filter("zip_code IS NOT NULL")
    income_counts = aggregate_measures(matured, "zip_code", "annual_income").select(
        "zip_code", "annual_income", *_DEFAULT_RATE_EXPRS[:2]
    )
    running_counts = with_running_totals(
        checkpoint(income_counts).dropna(),
        ["zip_code"],
        ["annual_income"],
        {"loans": "loan_count"},
    )
    deciles = running_counts.groupBy(
        *named(
            income_decile="int(10 * (running_loans - loan_count) DIV total_loans) + 1"
        )
    )
    return deciles.agg(
        *named(
            loan_count="sum(loan_count)",
            default_count="sum(default_count)",
            default_rate="sum(default_count) / sum(loan_count)",
            average_income="sum(annual_income * loan_count) / sum(loan_count)",
        )
    )


def fit_monotone_default_curve(measured: DataFrame) -> DataFrame:
    """Return observed default rates by sub-grade and their isotonic regression fit, non-decreasing from A1 to G5."""
    rates = default_rates(measured, ["sub_grade"]).filter(
        is_in("sub_grade", SUB_GRADES)
    )
    # Safe to collect: at most one row per sub-grade.
    sorted_rows = sorted(rates.collect())
    smoothed = pool_adjacent_violators(
        [(row.default_count, row.loan_count) for row in sorted_rows]
    )
    return create_small_df(
        measured.sparkSession,
        [
            (row.sub_grade, row.loan_count, row.default_rate, rate)
            for row, rate in zip(sorted_rows, smoothed)
        ],
        "sub_grade string, loan_count bigint, observed_rate double, smoothed_rate double",
    )


def estimate_default_rates(
    loans: DataFrame, by: Sequence[str], fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate default rates and standard errors from a random `fraction` of the matured loans.

    Sampling is based on a hash of `row_no`, so task retries and reruns select the same loans.
    """
    is_sampled = (
        f"pmod(xxhash64({seed:d}, row_no), {2**32}) < {round(fraction * 2**32)}"
    )
    counts = (
        filter_matured(loans)
        .groupBy(*by)
        .agg(
            *named(
                loan_count="count(*)",
                sampled_count=f"count_if({is_sampled})",
                rate_estimate=f"avg(double(is_default)) FILTER (WHERE {is_sampled})",
            )
        )
    )
    variance = "try_divide(rate_estimate * (1 - rate_estimate), sampled_count)"
    return counts.selectExpr("*", f"sqrt({variance}) AS standard_error")
