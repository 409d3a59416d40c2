"""Multivariate outlier detection on applicants' stated income, debts and credit history.

The anomaly score is the Mahalanobis distance from the portfolio's trimmed mean. It also detects values
that are typical individually but unusual in combination, such as a large loan on a small income.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.calendar import whole_months_between
from loanbook.functions.sql import literal, named, named_struct
from loanbook.operators.ordered import number_rows
from loanbook.operators.profiling import exact_quantiles
from loanbook.sources.scratch import checkpoint, temporary_table

# Maps each feature to whether it is compared on a log scale.
LOG_SCALE_BY_FEATURE = {
    "annual_income": True,
    "loan_amount": True,
    "dti": False,
    "revolving_balance": True,
    "revolving_utilization": False,
    "open_accounts": True,
    "total_accounts": True,
    "credit_history_months": True,
}
# Logically impossible conditions, flagged even when the individual values are common.
CONTRADICTION_RULES = {
    "more_open_than_total_accounts": "open_accounts > total_accounts",
    "more_bankruptcies_than_public_records": "public_record_bankruptcies > public_records",
    "credit_history_starts_after_issue": "earliest_credit_line_date > issue_date",
    "negative_amount": "least(annual_income, dti, revolving_balance, revolving_utilization) < 0",
}
# Exceeded by 0.1% of applications under a normal distribution (chi-square, 8 degrees of freedom).
REVIEW_DISTANCE_THRESHOLD = 5.11
# Loans with a value beyond this many robust standard deviations are excluded from the mean and covariance.
TRIM_Z_SCORE = 4

_NORMAL_P5_P95_RANGE = 3.29
_QUANTIZATION_STEPS = 2**16


def score_applications(loans: DataFrame) -> DataFrame:
    """Compute each loan's `anomaly_score`, `contradictions` and most anomalous feature.

    `has_extreme_value` distinguishes a univariate outlier, likely a data entry error, from an unusual
    combination. The most anomalous feature is reported as `main_attribute` and `stated_value`, with its
    `expected_value` given the other features. A missing value is imputed with its expected value, so it
    does not increase the score.
    """
    violations = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in CONTRADICTION_RULES.items()
    )
    history_months = whole_months_between("earliest_credit_line_date", "issue_date")
    applications = loans.selectExpr(
        "*", f"{history_months} AS credit_history_months"
    ).selectExpr(
        "row_no",
        f"concat_ws(',', {violations}) AS contradictions",
        *(f"double({name}) AS {name}" for name in LOG_SCALE_BY_FEATURE),
    )
    applications = temporary_table(applications)
    # asinh behaves like a log transform but also accepts zero and negative values.
    feature_exprs = [
        f"asinh({name})" if is_log else name
        for name, is_log in LOG_SCALE_BY_FEATURE.items()
    ]
    mean, precision = _estimate_mean_and_inverse_covariance(applications, feature_exprs)

    def build_conditional_mean_expr(feature_index: int, deviation_template: str) -> str:
        weights = -precision[feature_index] / precision[feature_index, feature_index]
        terms = (
            f"{literal(weight)} * {deviation_template.format(i)}"
            for i, weight in enumerate(weights.tolist())
            if i != feature_index
        )
        return f"({' + '.join(terms)})"

    indices = range(len(feature_exprs))
    centered = applications.selectExpr(
        "*", *(f"{feature_exprs[i]} - {literal(mean[i])} AS known_{i}" for i in indices)
    )
    imputed = centered.selectExpr(
        "*",
        *(
            f"coalesce(known_{i}, {build_conditional_mean_expr(i, 'coalesce(known_{}, 0)')}) AS off_{i}"
            for i in indices
        ),
    )
    residuals = imputed.selectExpr(
        "*",
        *(
            f"off_{i} - {build_conditional_mean_expr(i, 'off_{}')} AS surprise_{i}"
            for i in indices
        ),
    )

    weights = precision.diagonal().tolist()
    squared_distance = " + ".join(
        f"{literal(weights[i])} * off_{i} * surprise_{i}" for i in indices
    )
    feature_scores = ", ".join(
        named_struct(
            size=f"if(known_{i} IS NULL, NULL, {literal(weights[i])} * surprise_{i} * surprise_{i})",
            main_attribute=literal(name),
            stated_value=name,
            expected_value=f"{'sinh' if is_log else ''}({feature_exprs[i]} - surprise_{i})",
        )
        for i, (name, is_log) in enumerate(LOG_SCALE_BY_FEATURE.items())
    )
    thresholds = (TRIM_Z_SCORE * np.sqrt(np.linalg.inv(precision).diagonal())).tolist()
    scored = residuals.select(
        *named(
            row_no="row_no",
            anomaly_score=f"sqrt(greatest({squared_distance}, 0))",
            has_extreme_value=f"({' OR '.join(f'abs(known_{i}) > {literal(thresholds[i])}' for i in indices)}) IS TRUE",
            worst=f"greatest({feature_scores})",
            contradictions="contradictions",
        )
    )
    return scored.selectExpr("* EXCEPT (worst)", "worst.*").drop("size")


def build_review_queue(
    scored: DataFrame, min_distance: float = REVIEW_DISTANCE_THRESHOLD
) -> DataFrame:
    """Add `review_rank` by descending anomaly score, and flag outliers and contradictions as `needs_review`."""
    ranked = number_rows(
        checkpoint(scored), [], [F.desc("anomaly_score"), "row_no"], "review_rank"
    )
    needs_review = f"anomaly_score >= {literal(min_distance)} OR contradictions != ''"
    return ranked.select(
        "review_rank", *named(needs_review=needs_review), *scored.columns
    )


def _estimate_mean_and_inverse_covariance(
    applications: DataFrame, feature_exprs: list[str]
) -> tuple[list[float], np.ndarray]:
    """Estimate the mean and inverse covariance from applications with no missing or extreme feature values."""
    quantiles = exact_quantiles(
        applications,
        {expr: f"rint({expr} * 1000) / 1000" for expr in feature_exprs},
        (0.05, 0.5, 0.95),
    )
    p5, median, p95 = np.array(
        [quantiles.get(expr, [0.0] * 3) for expr in feature_exprs]
    ).T
    robust_std = np.where(p95 > p5, (p95 - p5) / _NORMAL_P5_P95_RANGE, 1.0)

    indices = range(len(feature_exprs))
    scaled = applications.selectExpr(
        *(
            f"({feature_exprs[i]} - {literal(median[i])}) / {literal(robust_std[i])} AS z{i}"
            for i in indices
        )
    )
    inliers = scaled.filter(
        " AND ".join(f"abs(z{i}) <= {TRIM_Z_SCORE}" for i in indices)
    )
    pairs = list(combinations_with_replacement(indices, 2))
    # Integer sums are order-independent, so quantizing keeps the ranks independent of partitioning.
    terms = [*(f"z{i}" for i in indices), *(f"z{i} * z{j}" for i, j in pairs)]
    row_count, *totals = inliers.selectExpr(
        "count(*)",
        *(f"sum(bigint(rint({term} * {_QUANTIZATION_STEPS})))" for term in terms),
    ).first()

    # Regularize with one uncorrelated pseudo-observation so that the matrix is always invertible.
    averages = (
        np.array([total or 0.0 for total in totals])
        / _QUANTIZATION_STEPS
        / (row_count + 1)
    )
    mean = averages[: len(feature_exprs)]
    moments = np.zeros((len(feature_exprs), len(feature_exprs)))
    for (i, j), average in zip(pairs, averages[len(feature_exprs) :], strict=True):
        moments[i, j] = moments[j, i] = average
    covariance = (
        moments
        - np.outer(mean, mean)
        + np.eye(len(feature_exprs)) * max(1 / (row_count + 1), 1e-3)
    )
    return (median + mean * robust_std).tolist(), np.linalg.inv(
        covariance * np.outer(robust_std, robust_std)
    )
