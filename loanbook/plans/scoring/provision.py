"""Recovery rate model for charged-off loans, and loss provisions for open loans."""

from functools import partial

from pyspark.sql import DataFrame

from loanbook.operators.regression import Regression
from loanbook.plans.loans import IS_OPEN, with_maturity
from loanbook.plans.scoring.default_risk import prepare_default_dataset, learn_default
from loanbook.plans.scoring.predictors import learn, with_predictors
from loanbook.running import run_concurrently
from loanbook.sources import folders
from loanbook.sources.scratch import temporary_table

# Recovered fraction of a defaulted loan's unpaid principal, clipped to [0, 1]. Null for any other loan.
RECOVERY_RATE = (
    "CASE WHEN is_default AND recoveries IS NOT NULL AND funded_amount > total_received_principal "
    "THEN least(greatest(recoveries / (funded_amount - total_received_principal), 0), 1) END"
)


def learn_recovery(examples: DataFrame) -> Regression:
    """Fit a fractional logistic regression for `recovery_rate`, so that predictions lie between 0 and 1."""
    return learn(
        examples.filter("in_training AND recovery_rate IS NOT NULL"),
        "recovery_rate",
        "binomial",
    )


def train_recovery_model(loans: DataFrame, folder: str) -> DataFrame:
    """Train and save the `model` on matured defaults, and return actual and predicted recovery for all defaults."""
    defaulted = with_maturity(loans).filter("is_default")
    passthrough_exprs = (
        "row_no",
        "coalesce(is_matured, false) AS in_training",
        f"{RECOVERY_RATE} AS recovery_rate",
    )
    examples = temporary_table(with_predictors(defaulted, *passthrough_exprs)).filter(
        "recovery_rate IS NOT NULL"
    )
    model = learn_recovery(examples)
    model.save(folders.child(folder, "model"))
    return examples.selectExpr(
        "row_no",
        "in_training",
        "recovery_rate",
        f"{model.prediction} AS predicted_rate",
    )


def provision_loans(loans: DataFrame) -> DataFrame:
    """Compute each open loan's provision as exposure times predicted default probability and loss given default."""
    examples = prepare_default_dataset(
        loans,
        "credit_risk_tier",
        f"if({IS_OPEN}, outstanding_principal, NULL) AS exposure",
        f"{RECOVERY_RATE} AS recovery_rate",
        to_score=IS_OPEN,
    )
    training_tasks = {
        "default": partial(learn_default, examples),
        "recovery": partial(learn_recovery, examples),
    }
    default_model, recovery_model = run_concurrently(
        loans.sparkSession, training_tasks
    ).values()
    scored = examples.filter("exposure IS NOT NULL").selectExpr(
        "row_no",
        "credit_risk_tier",
        "exposure",
        f"{default_model.prediction} AS default_probability",
        f"1 - {recovery_model.prediction} AS loss_given_default",
    )
    return scored.selectExpr(
        "*", "exposure * default_probability * loss_given_default AS provision"
    )
