"""Probability of default model, trained on matured loans that were either repaid or charged off."""

import logging
import math
from functools import partial

from pyspark.sql import DataFrame

from loanbook.functions.sql import case_when, is_in
from loanbook.operators.regression import Regression, fit_regression
from loanbook.operators.statistics import compute_ranking_metrics
from loanbook.plans.loans import (
    HAS_PLAUSIBLE_RATE,
    IS_RESOLVED,
    filter_matured,
    filter_parsed,
    with_maturity,
)
from loanbook.plans.scoring.predictors import learn, with_predictors
from loanbook.running import run_concurrently
from loanbook.sources import folders
from loanbook.sources.scratch import temporary_table
from loanbook.sources.tables import replace_table, create_small_df

logger = logging.getLogger(__name__)

BACKTEST_YEARS = 3
ODDS_RATIO_PREDICTORS = {
    "interest_rate": "interest_rate",
    "dti": "dti",
    "term_months": "term_months",
    "log_income": "ln(annual_income)",
}


def prepare_default_dataset(
    loans: DataFrame, *passthrough_exprs: str, to_score: str = "true"
) -> DataFrame:
    """Return predictors and outcomes for training loans (`in_training`) and loans matching `to_score`.

    The result is materialized so that the loans are parsed only once.
    """
    in_training = f"{IS_RESOLVED} AND coalesce(is_matured, false)"
    return temporary_table(
        with_predictors(
            with_maturity(loans).filter(f"({to_score}) OR ({in_training})"),
            "row_no",
            "is_default",
            f"{IS_RESOLVED} AS is_resolved",
            f"{in_training} AS in_training",
            *passthrough_exprs,
        )
    )


def learn_default(examples: DataFrame) -> Regression:
    """Fit a logistic regression for default on the training rows from `prepare_default_dataset`."""
    return learn(examples.filter("in_training"), "is_default", "binomial")


def evaluate_model(scored: DataFrame, by: str) -> DataFrame:
    """Compute AUC, KS, and predicted and actual default rates for each group of resolved, scored loans."""
    # Round to four decimals: precise enough for any decision, and leaves few distinct scores to sort.
    rounded = scored.selectExpr(
        by, "is_default", "rint(default_probability * 1e4) / 1e4 AS score"
    )
    return compute_ranking_metrics(rounded, [by], "score", "is_default").selectExpr(
        by,
        "negatives + positives AS loan_count",
        "auc",
        "ks",
        "mean_score AS predicted_rate",
        "positives / (negatives + positives) AS actual_rate",
    )


def write_model_metrics(scored: DataFrame, by: str, folder: str) -> None:
    """Write the `evaluate_model` metrics to a small `quality` table in `folder`, and log each row."""
    for metrics in replace_table(
        evaluate_model(scored, by), folders.child(folder, "quality")
    ).collect():
        logger.info("Model quality: %s", metrics.asDict())


def train_default_model(loans: DataFrame, folder: str) -> DataFrame:
    """Train and save the `model`, write in- and out-of-sample metrics to `quality`, and score every loan."""
    examples = prepare_default_dataset(loans)
    model = learn_default(examples)
    model.save(folders.child(folder, "model"))
    scored = examples.selectExpr("*", f"{model.prediction} AS default_probability")
    write_model_metrics(scored.filter("is_resolved"), "in_training", folder)
    return scored.select("row_no", "in_training", "default_probability")


def backtest(
    loans: DataFrame, folder: str, num_years: int = BACKTEST_YEARS
) -> DataFrame:
    """Score each of the latest matured vintages with a model trained only on earlier vintages.

    Metrics are written to the `quality` table in `folder`.
    """
    resolved = filter_matured(loans).filter(IS_RESOLVED)
    examples = temporary_table(
        with_predictors(
            resolved, "row_no", "year(issue_date) AS test_year", "is_default"
        )
    )
    counts_by_year = dict(examples.groupBy("test_year").count().collect())
    test_years = sorted(counts_by_year)[1:][-num_years:]

    training_tasks = {
        year: partial(
            learn, examples.filter(f"test_year < {year}"), "is_default", "binomial"
        )
        for year in test_years
    }
    models = run_concurrently(loans.sparkSession, training_tasks)
    training_count = case_when(
        (f"test_year = {year}", str(model.examples)) for year, model in models.items()
    )
    prediction = case_when(
        (f"test_year = {year}", model.prediction) for year, model in models.items()
    )
    scored = examples.filter(is_in("test_year", test_years)).selectExpr(
        "row_no",
        "test_year",
        f"bigint({training_count}) AS training_loans",
        "is_default",
        f"double({prediction}) AS default_probability",
    )
    write_model_metrics(scored, "test_year", folder)
    return scored


def compute_odds_ratios(loans: DataFrame) -> DataFrame:
    """Compute default odds ratios per unit of interest rate, debt-to-income, term and log income.

    Uses an unregularized maximum-likelihood fit. The ratios are null when all loans have the same outcome.
    """
    has_valid_predictors = f"{HAS_PLAUSIBLE_RATE} AND dti BETWEEN 0 AND 100 AND term_months IS NOT NULL AND annual_income > 0"
    examples = filter_parsed(
        filter_matured(loans).filter(IS_RESOLVED), has_valid_predictors
    )
    model = fit_regression(examples, "is_default", ODDS_RATIO_PREDICTORS, "binomial")
    ratios = {
        term.name: math.exp(min(term.coefficient, 700))
        for term in model.terms
        if len(model.terms) > 1
    }
    rows = [
        (factor, ratios.get(factor), model.examples)
        for factor in ("intercept", *ODDS_RATIO_PREDICTORS)
    ]
    return create_small_df(
        loans.sparkSession, rows, "factor string, odds_ratio double, loans_used bigint"
    )
