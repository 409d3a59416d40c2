"""Portfolio size and growth, computed from additive measures."""

from pyspark.sql import DataFrame

from loanbook.functions.calendar import year_month
from loanbook.plans.reports.ledger import AVERAGE_RATE, aggregate_measures

_VOLUME_EXPRS = (
    "loan_count",
    "requested_volume",
    "funded_volume",
    f"{AVERAGE_RATE} AS average_rate",
)


def overview(measured: DataFrame) -> DataFrame:
    """Return one row with the loan count, requested and funded volume, and unweighted average rate."""
    return aggregate_measures(measured).selectExpr(*_VOLUME_EXPRS)


def issuance_trend(measured: DataFrame) -> DataFrame:
    """Return the overview metrics for each issue month that has loans."""
    monthly = aggregate_measures(measured, "issue_date").filter(
        "issue_date IS NOT NULL"
    )
    return monthly.selectExpr(
        f"{year_month('issue_date')} AS year_month", *_VOLUME_EXPRS
    )
