"""Additive measures used by the standard reports.

Reports only sum these measures, so results are the same for loan-level rows and for `aggregate_measures`
output at any grain that includes `issue_date` and the report's grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanbook.functions.sql import named
from loanbook.sources.scratch import checkpoint

# Maps each measure to its loan-level SQL expression and required columns.
MEASURES = {
    "loan_count": ("1L", []),
    "default_count": ("bigint(is_default)", ["is_default"]),
    "current_count": ("bigint(is_current)", ["is_current"]),
    "rated_count": ("bigint(interest_rate IS NOT NULL)", ["interest_rate"]),
    "rate_sum": ("interest_rate", ["interest_rate"]),
    "requested_volume": ("loan_amount", ["loan_amount"]),
    "funded_volume": ("funded_amount", ["funded_amount"]),
    "exposure": ("outstanding_principal", ["outstanding_principal"]),
    "interest_received": ("total_received_interest", ["total_received_interest"]),
    "recovered": ("if(is_default, recoveries, NULL)", ["is_default", "recoveries"]),
    "gross_loss": (
        "if(is_default, funded_amount - total_received_principal, NULL)",
        ["is_default", "funded_amount", "total_received_principal"],
    ),
}

# Ratios of summed measures.
DEFAULT_RATE = "try_divide(default_count, loan_count)"
AVERAGE_RATE = "try_divide(rate_sum, rated_count)"


def with_measures(loans: DataFrame) -> DataFrame:
    """Add every measure whose required columns are present. Accepts classified loans or fact rows."""
    available_columns = set(loans.columns)
    measure_exprs = (
        f"{expr} AS {name}"
        for name, (expr, required) in MEASURES.items()
        if available_columns.issuperset(required)
    )
    return loans.selectExpr("*", *measure_exprs)


def get_measure_columns(measured: DataFrame) -> list[str]:
    """Return the names of the measure columns in the DataFrame."""
    return [name for name in measured.columns if name in MEASURES]


def total(measure: str, condition: str | None = None) -> str:
    """Build a SQL sum of a measure, optionally filtered by `condition`. Nulls are ignored and an empty sum is 0."""
    return f"coalesce(sum({f'if({condition}, {measure}, NULL)' if condition else measure}), 0)"


def aggregate_measures(measured: DataFrame, *keys: str) -> DataFrame:
    """Sum every measure, grouped by `keys`."""
    return measured.groupBy(*keys).agg(
        *named(**{measure: total(measure) for measure in get_measure_columns(measured)})
    )


def aggregate_monthly_measures(
    measured: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` by `keys` and issue month, and checkpoint to avoid a second scan for the maturity cutoff."""
    keys = list(dict.fromkeys(["issue_date", *keys]))
    return checkpoint(aggregate_measures(measured.select(*keys, *measures), *keys))
