"""Model predictors known at origination. Loan status, balance and payments are excluded to avoid target leakage."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanbook.functions.calendar import whole_months_between
from loanbook.functions.risk import SUB_GRADES
from loanbook.functions.sql import literal, named
from loanbook.operators.regression import Family, Regression, fit_regression
from loanbook.plans.loans import HAS_PLAUSIBLE_RATE


class NumericPredictor(NamedTuple):
    """A numeric predictor: a SQL expression over classified loans, and the bounds used to clip outliers."""

    expression: str
    low: float
    high: float


APPLICATION_PREDICTORS = {
    "log_income": NumericPredictor("ln(annual_income)", 8.5, 13.5),
    "log_amount": NumericPredictor("ln(loan_amount)", 6, 11.5),
    "term": NumericPredictor("term_months", 12, 84),
    "debt_to_income": NumericPredictor("if(dti BETWEEN 0 AND 100, dti, NULL)", 0, 60),
    "utilization": NumericPredictor("revolving_utilization", 0, 150),
    "delinquencies": NumericPredictor("delinquencies_2yrs", 0, 6),
    "inquiries": NumericPredictor("inquiries_last_6mths", 0, 8),
    "derogatory_records": NumericPredictor("public_records", 0, 4),
    "accounts": NumericPredictor("open_accounts", 0, 40),
    "credit_history_months": NumericPredictor(
        whole_months_between("earliest_credit_line_date", "issue_date"), 0, 600
    ),
    "years_employed": NumericPredictor("employment_length_years", 0, 10),
}
# Predictors that reflect the lender's own risk assessment.
PRICING_PREDICTORS = {
    "rate": NumericPredictor(f"if({HAS_PLAUSIBLE_RATE}, interest_rate, NULL)", 0, 40),
    "sub_grade_rank": NumericPredictor(
        f"nullif(array_position(array({', '.join(map(literal, SUB_GRADES))}), sub_grade), 0)",
        1,
        len(SUB_GRADES),
    ),
}
NUMERIC_PREDICTORS = {**APPLICATION_PREDICTORS, **PRICING_PREDICTORS}
CATEGORICAL_PREDICTORS = (
    "purpose",
    "home_ownership",
    "verification_status",
    "application_type",
)

# Category labels below this frequency are not one-hot encoded, which also bounds the number of terms.
MIN_LABEL_SHARE = 0.005
RIDGE_PENALTY = 15.0


def with_predictors(loans: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Select `passthrough_exprs` and all predictors. Numeric predictors are clipped, and null when unknown."""
    predictors = loans.selectExpr(
        *passthrough_exprs,
        *CATEGORICAL_PREDICTORS,
        *(
            f"double({predictor.expression}) AS {name}"
            for name, predictor in NUMERIC_PREDICTORS.items()
        ),
    )
    clipped_exprs = (
        f"CASE WHEN {name} < {low} THEN {low} WHEN {name} > {high} THEN {high} ELSE {name} END AS {name}"
        for name, (_, low, high) in NUMERIC_PREDICTORS.items()
    )
    return predictors.selectExpr(
        f"* EXCEPT ({', '.join(NUMERIC_PREDICTORS)})", *clipped_exprs
    )


def find_frequent_labels(
    examples: DataFrame,
    row_count: int,
    categories: Sequence[str] = CATEGORICAL_PREDICTORS,
) -> list[tuple[str, str]]:
    """Return the (category, label) pairs that occur in at least `MIN_LABEL_SHARE` of the `row_count` examples."""
    counts = (
        examples.unpivot([], list(categories), "category", "label")
        .groupBy("category", "label")
        .count()
    )
    frequent_labels = counts.filter(
        f"label IS NOT NULL AND count >= {MIN_LABEL_SHARE * row_count}"
    )
    return sorted((row.category, row.label) for row in frequent_labels.collect())


def learn(
    examples: DataFrame,
    label: str,
    family: Family,
    measures: Mapping[str, NumericPredictor] = NUMERIC_PREDICTORS,
) -> Regression:
    """Fit a ridge regression for the column `label` on `examples`, the materialized output of `with_predictors`.

    Missing numeric values are mean-imputed, and null, rare or unseen categorical values are encoded as
    all zeros, so the model can score any loan. Numeric predictors are divided by two standard deviations
    to roughly match the scale of the one-hot terms, so that the ridge penalty shrinks both equally.
    """
    moment_exprs = {
        name: f"struct(avg({name}), stddev_pop({name}))" for name in measures
    }
    row_count, *moments = examples.select(
        *named(size="count(*)", **moment_exprs)
    ).first()
    terms = {
        name: f"coalesce(({name} - {literal(mean)}) / {literal(2 * std)}, 0)"
        for name, (mean, std) in zip(measures, moments, strict=True)
        if std and std > 1e-9
    }
    for category, value in find_frequent_labels(examples, row_count):
        terms[f"{category} = {value}"] = f"int({category} <=> {literal(value)})"
    return fit_regression(examples, label, terms, family, RIDGE_PENALTY)
