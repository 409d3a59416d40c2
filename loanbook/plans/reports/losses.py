"""Credit losses and returns by grade, computed from additive measures.

The provision is the standard expected loss: probability of default (PD) times loss given default (LGD) times
exposure. PD and LGD are estimated on matured loans, and exposure is the outstanding principal of all loans.
"""

from pyspark.sql import DataFrame

from loanbook.functions.sql import named
from loanbook.plans.loans import with_maturity
from loanbook.plans.reports.ledger import (
    AVERAGE_RATE,
    get_measure_columns,
    aggregate_monthly_measures,
    total,
)

# Staged columns required to derive the measures used in this module.
LOSS_COLUMNS = (
    "grade",
    "issue_date",
    "loan_status",
    "funded_amount",
    "outstanding_principal",
    "total_received_principal",
    "total_received_interest",
    "recoveries",
)


def compute_loss_provision(measured: DataFrame) -> DataFrame:
    """Compute PD, LGD, exposure and provision by grade. The provision is null for grades with no matured loans."""
    return _compute_loss_metrics_by_grade(measured).selectExpr(
        "grade",
        "default_rate AS default_probability",
        "loss_given_default",
        "exposure",
        "provision",
    )


def risk_adjusted_return(measured: DataFrame) -> DataFrame:
    """Compute (interest - net loss) / funded volume for matured loans by grade. Lifetime, not annualized."""
    grade_metrics = _compute_loss_metrics_by_grade(measured).filter(
        "matured_loan_count > 0"
    )
    return grade_metrics.selectExpr(
        "grade",
        "matured_funded_volume AS funded_volume",
        "matured_interest_received AS interest_received",
        "net_loss",
        "risk_adjusted_return",
    )


def loss_and_return(measured: DataFrame) -> DataFrame:
    """Compute dashboard metrics by grade: loan count, volume, average rate, default rate, provision and return."""
    return _compute_loss_metrics_by_grade(measured).selectExpr(
        "grade",
        "loan_count",
        "funded_volume",
        f"{AVERAGE_RATE} AS average_rate",
        "default_rate",
        "provision",
        "risk_adjusted_return",
    )


def _compute_loss_metrics_by_grade(measured: DataFrame) -> DataFrame:
    overall_exprs = {
        measure: total(measure) for measure in get_measure_columns(measured)
    }
    matured_exprs = {
        f"matured_{measure}": total(measure, "is_matured")
        for measure in get_measure_columns(measured)
    }
    monthly = aggregate_monthly_measures(
        measured, ["grade"], get_measure_columns(measured)
    )
    grade_totals = (
        with_maturity(monthly)
        .groupBy("grade")
        .agg(*named(**overall_exprs, **matured_exprs))
    )
    loss_factors = grade_totals.selectExpr(
        "*",
        "try_divide(matured_default_count, matured_loan_count) AS default_rate",
        "matured_gross_loss - matured_recovered AS net_loss",
        "coalesce(try_divide(matured_gross_loss - matured_recovered, matured_gross_loss), 0) AS loss_given_default",
    )
    return loss_factors.selectExpr(
        "*",
        "default_rate * loss_given_default * exposure AS provision",
        "try_divide(matured_interest_received - net_loss, matured_funded_volume) AS risk_adjusted_return",
    )
