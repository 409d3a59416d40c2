"""Loan state history, built from reports that may be duplicated, late-arriving or corrected.

Loans are keyed by `loan_hash`. The report with the latest `reported_at` takes precedence, with ties broken by
the highest `report_id`, regardless of load order. Duplicates tie on both, so they need no separate deduplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.calendar import month_index, year_month
from loanbook.functions.hashing import LOAN_HASH, surrogate_key
from loanbook.functions.risk import RESOLVED_STATUSES
from loanbook.functions.sql import case_when, named, is_in
from loanbook.operators.incremental import get_latest_per_key
from loanbook.operators.periods import build_state_periods
from loanbook.plans.loans import classify, parse_loans
from loanbook.schema import ISSUE_COLUMNS
from loanbook.sources.scratch import checkpoint

REPORT_ORDER = ("reported_at", "report_id")
STATE_COLUMNS = (
    "grade",
    "loan_status",
    "outstanding_principal",
    "total_payment",
    "total_received_interest",
)

# Applied after deduplication to one row per loan and calendar month.
_LOAN_MONTH_WINDOW = "OVER (PARTITION BY loan_hash ORDER BY month)"


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse and classify raw reports and add `loan_hash`. Also supports streaming DataFrames."""
    return classify(
        parse_loans(
            reports,
            f"{LOAN_HASH} AS loan_hash",
            "load_no",
            *REPORT_ORDER,
            only=STATE_COLUMNS,
        )
    )


def build_status_history(reports: DataFrame) -> DataFrame:
    """Build each loan's risk status history (SCD Type 2). Periods are contiguous and the last is open-ended."""
    statuses = parse_reports(reports).select("loan_hash", *REPORT_ORDER, "risk_status")
    deduplicated = get_latest_per_key(
        statuses, ["loan_hash", "reported_at"], ["report_id"]
    ).drop("report_id")
    return build_state_periods(
        checkpoint(deduplicated), "loan_hash", "reported_at", "risk_status"
    ).selectExpr(
        "loan_hash",
        "valid_from",
        "valid_to",
        "risk_status",
        "valid_to IS NULL AS is_latest",
        "observations AS report_count",
    )


def get_monthly_states(reports: DataFrame, *columns: str) -> DataFrame:
    """Return each loan's latest state per reported `month`, with its `next_month` and `next_status`."""
    states = parse_reports(reports).selectExpr(
        "loan_hash",
        f"{month_index('reported_at')} AS month",
        *REPORT_ORDER,
        "risk_status",
        *columns,
    )
    return get_latest_per_key(states, ["loan_hash", "month"], REPORT_ORDER).select(
        "*",
        *named(
            next_month=f"lead(month) {_LOAN_MONTH_WINDOW}",
            next_status=f"lead(risk_status) {_LOAN_MONTH_WINDOW}",
        ),
    )


def monthly_moves(reports: DataFrame, *columns: str) -> DataFrame:
    """Return each loan's status transitions between consecutive months, with `columns` from the earlier month."""
    transitions = get_monthly_states(reports, *columns).filter("next_month = month + 1")
    return transitions.selectExpr(
        "risk_status AS from_status", "next_status AS to_status", *columns
    )


def compute_roll_rates(reports: DataFrame) -> DataFrame:
    """Compute the count, roll rate and balance of each month-over-month risk status transition."""
    transitions = monthly_moves(reports, "outstanding_principal").groupBy(
        "from_status", "to_status"
    )
    return transitions.agg(
        *named(
            move_count="count(*)",
            roll_rate="count(*) / sum(count(*)) OVER (PARTITION BY from_status)",
            balance_moved="coalesce(sum(outstanding_principal), 0)",
        )
    )


def compute_month_end_portfolio(reports: DataFrame) -> DataFrame:
    """Compute loan count and balance by risk status at each reported month end, forward-filling unreported loans.

    States that cover the same range of months are pre-aggregated, so only the aggregates, rather than
    individual loans, are exploded to one row per month.
    """
    states = get_monthly_states(reports, "outstanding_principal").groupBy(
        "risk_status", "month", "next_month"
    )
    period_totals = checkpoint(
        states.agg(
            *named(
                loans="count(*)",
                balance="sum(outstanding_principal)",
                label=year_month("max(reported_at)"),
            )
        )
    )
    calendar = period_totals.selectExpr(
        "collect_set(struct(month AS at, label AS year_month))"
    ).scalar()
    covered_months = "filter(calendar, end -> end.at >= month AND (next_month IS NULL OR end.at < next_month))"
    month_ends = period_totals.withColumn("calendar", calendar).select(
        "*", F.expr(f"inline({covered_months})")
    )
    return month_ends.groupBy("year_month", "risk_status").agg(
        *named(
            loan_count="sum(loans)", outstanding_principal="coalesce(sum(balance), 0)"
        )
    )


def compute_balance_rollforward(reports: DataFrame) -> DataFrame:
    """Break down each reported month's balance change into new loans, adjustments, charge-offs and repayments.

    A loan with no report in a month is unchanged, so only reported states are compared, and the balances
    are the running total of the changes. A null balance counts as 0, and a change to or from it is an adjustment.
    """
    states = get_monthly_states(
        reports,
        "outstanding_principal AS balance",
        "total_received_interest AS interest",
    )
    previous_balance = f"lag(balance) {_LOAN_MONTH_WINDOW}"
    causes = [
        (f"lag(month) {_LOAN_MONTH_WINDOW} IS NULL", "'added'"),
        (f"(balance <= {previous_balance}) IS NOT TRUE", "'adjusted'"),
        ("risk_status = 'default'", "'charged_off'"),
    ]
    changes = states.select(
        *named(
            year_month=year_month("reported_at"),
            cause=case_when(causes, "'repaid'"),
            change=f"coalesce(balance, 0) - coalesce({previous_balance}, 0)",
            collected=f"interest - lag(interest) {_LOAN_MONTH_WINDOW}",
        )
    )
    # These unpartitioned windows process only one row per month.
    running_total = "sum(sum(change)) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    signs = {"added": 1, "adjusted": 1, "charged_off": -1, "repaid": -1}
    amounts = {
        "opening_balance": running_total.format("1 PRECEDING"),
        **{
            cause: f"sum(if(cause = '{cause}', {sign} * change, 0))"
            for cause, sign in signs.items()
        },
        "closing_balance": running_total.format("CURRENT ROW"),
        "interest_collected": "sum(collected)",
    }
    rounded_amounts = {
        name: f"round(coalesce({amount}, 0), 2)" for name, amount in amounts.items()
    }
    return changes.groupBy("year_month").agg(*named(**rounded_amounts))


def compute_status_drift(extract: DataFrame, reports: DataFrame) -> DataFrame:
    """Aggregate the extract's loans by stored and latest reported risk status, with both balances.

    A fact table that only appends new issue months never updates the stored values, so every mismatch
    is an error in downstream reporting. Unreported loans count as unchanged.

    A report restates the one loan that matches it on all origination columns and is not yet paid or
    charged off. If several loans match, they keep their balance and their status is `ambiguous`.
    """
    join_key_expr = f"{surrogate_key(*ISSUE_COLUMNS)} AS identity"
    stored = classify(parse_loans(extract, join_key_expr, only=STATE_COLUMNS)).groupBy(
        "identity", "risk_status"
    )
    stored = stored.agg(*named(loans="count(*)", balance="sum(outstanding_principal)"))
    # Each window partition has at most one row per status.
    is_unresolved = f"NOT {is_in('risk_status', RESOLVED_STATUSES)}"
    stored = stored.selectExpr(
        "*",
        f"sum(if({is_unresolved}, loans, 0)) OVER (PARTITION BY identity) AS candidates",
    )

    states = classify(
        parse_loans(reports, join_key_expr, *REPORT_ORDER, only=STATE_COLUMNS)
    ).select(
        "identity",
        *REPORT_ORDER,
        *named(reported_status="risk_status", reported_balance="outstanding_principal"),
    )
    joined = stored.join(
        get_latest_per_key(states, ["identity"], REPORT_ORDER), "identity", "left"
    )
    is_restated = f"report_id IS NOT NULL AND {is_unresolved}"
    latest_status = f"if({is_restated}, if(candidates = 1, reported_status, 'ambiguous'), risk_status)"
    return joined.groupBy(
        *named(stored_status="risk_status", latest_status=latest_status)
    ).agg(
        *named(
            loan_count="sum(loans)",
            stored_balance="coalesce(sum(balance), 0)",
            latest_balance=f"coalesce(sum(if({is_restated} AND candidates = 1, reported_balance, balance)), 0)",
        )
    )
