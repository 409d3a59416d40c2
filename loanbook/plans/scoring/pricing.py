"""Interest rate model that measures how far recent loans deviate from historical pricing."""

from pyspark.sql import DataFrame

from loanbook.plans.loans import HAS_PLAUSIBLE_RATE, with_maturity
from loanbook.plans.scoring.predictors import (
    APPLICATION_PREDICTORS,
    learn,
    with_predictors,
)
from loanbook.sources import folders
from loanbook.sources.scratch import temporary_table


def train_rate_model(loans: DataFrame, folder: str) -> DataFrame:
    """Train and save an interest rate `model` on loans at least a year old, and return residuals for newer loans.

    The model uses only application predictors, because grade and installment would leak the target.
    """
    loans_with_maturity = with_maturity(loans, years=1)
    examples = temporary_table(
        with_predictors(
            loans_with_maturity, "row_no", "interest_rate", "is_matured AS in_training"
        )
    )
    valid_examples = examples.filter(HAS_PLAUSIBLE_RATE)
    model = learn(
        valid_examples.filter("in_training"),
        "interest_rate",
        "gaussian",
        APPLICATION_PREDICTORS,
    )
    model.save(folders.child(folder, "model"))
    recent_loans = valid_examples.filter("NOT in_training")
    scored = recent_loans.selectExpr(
        "row_no", "interest_rate", f"{model.prediction} AS predicted_rate"
    )
    return scored.selectExpr("*", "interest_rate - predicted_rate AS rate_gap")
