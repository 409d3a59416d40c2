"""Predictive power of borrower attributes and interest rates for default, and population drift metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.sql import literal, named
from loanbook.operators.statistics import compute_ranking_metrics
from loanbook.plans.loans import IS_RESOLVED, filter_matured, with_maturity
from loanbook.sources.scratch import checkpoint

ATTRIBUTES = (
    "grade",
    "purpose",
    "home_ownership",
    "dti_bucket",
    "revolving_utilization_bucket",
    "employment_length_bucket",
)
# Lower bound on shares, which keeps the stability index finite when a value is absent from one cohort.
MIN_SHARE = 0.0001

# Sentinel issue year that groups all matured loans into one baseline cohort.
_BASELINE = 0


def compute_information_values(
    loans: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute weight of evidence per value and information value per attribute on matured, resolved loans.

    No smoothing is applied: weight of evidence is null for a value with no paid or no defaulted loans.
    """
    resolved = filter_matured(loans).filter(IS_RESOLVED)
    unpivoted = resolved.unpivot(
        "is_default", list(attributes), "attribute", "attribute_value"
    )
    count_exprs = named(
        paid_count="count_if(NOT is_default)", default_count="count_if(is_default)"
    )
    counts = checkpoint(
        unpivoted.groupBy("attribute", "attribute_value").agg(*count_exprs)
    )

    first_attribute_counts = counts.filter(f"attribute = {literal(attributes[0])}")
    total_paid, total_defaulted = first_attribute_counts.selectExpr(
        "sum(paid_count)", "sum(default_count)"
    ).first()
    paid_share = f"try_divide(paid_count, {total_paid or 0})"
    default_share = f"try_divide(default_count, {total_defaulted or 0})"
    woe = counts.selectExpr(
        "*", f"ln(try_divide({paid_share}, {default_share})) AS weight_of_evidence"
    )
    information_values = woe.groupBy("attribute").agg(
        *named(
            information_value=f"coalesce(sum(({paid_share} - {default_share}) * weight_of_evidence), 0)"
        )
    )
    # Safe to broadcast: one row per attribute.
    return woe.join(F.broadcast(information_values), "attribute")


def compute_population_stability(
    loans: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute the population stability index (PSI) per attribute and recent issue year against matured loans.

    By the usual rule of thumb, a PSI below 0.1 is stable and above 0.25 indicates a material shift.
    """
    cohorts = with_maturity(loans).selectExpr(
        f"if(is_matured, {_BASELINE}, year(issue_date)) AS cohort", *attributes
    )
    unpivoted = cohorts.unpivot("cohort", list(attributes), "attribute", "value")
    counts = checkpoint(
        unpivoted.groupBy("attribute", "value", "cohort").count()
    ).filter("cohort IS NOT NULL")

    # Safe to collect: one row per calendar year, plus the baseline.
    cohort_sizes = dict(
        counts.filter(f"attribute = {literal(attributes[0])}")
        .groupBy("cohort")
        .sum("count")
        .collect()
    )
    baseline_size = cohort_sizes.pop(_BASELINE, 0)
    size_map_entries = ", ".join(
        f"{year}, {size}" for year, size in cohort_sizes.items() if baseline_size
    )

    per_value = counts.groupBy("attribute", "value").agg(
        *named(by_cohort="map_from_entries(collect_list(struct(cohort, count)))")
    )
    per_year = per_value.selectExpr(
        "*",
        f"explode(CAST(map({size_map_entries}) AS MAP<INT, BIGINT>)) AS (issue_year, loan_count)",
    )
    actual = f"greatest(by_cohort[issue_year] / loan_count, {literal(MIN_SHARE)})"
    expected = (
        f"greatest(by_cohort[{_BASELINE}] / {baseline_size}, {literal(MIN_SHARE)})"
    )
    return per_year.groupBy("attribute", "issue_year", "loan_count").agg(
        *named(
            stability_index=f"sum(({actual} - {expected}) * ln({actual} / {expected}))"
        )
    )


def compute_rate_ranking_metrics(loans: DataFrame) -> DataFrame:
    """Compute AUC and KS per issue year for interest rate as a predictor of default on resolved loans."""
    resolved = loans.filter(IS_RESOLVED).selectExpr(
        "year(issue_date) AS issue_year", "interest_rate", "is_default"
    )
    metrics = compute_ranking_metrics(
        resolved, ["issue_year"], "interest_rate", "is_default"
    )
    return metrics.selectExpr(
        "issue_year",
        "negatives AS paid_count",
        "positives AS default_count",
        "auc",
        "ks",
    )
