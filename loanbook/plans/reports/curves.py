"""Loan performance over time: vintage and survival curves, runoff, prepayment speeds and realized yields."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.calendar import whole_months_between, year_month
from loanbook.functions.cashflow import (
    balance_after,
    months_to_repay,
    irr_initial_guess,
    irr_newton_step,
)
from loanbook.functions.sql import named
from loanbook.plans.loans import HAS_PLAUSIBLE_RATE, IS_OPEN, IS_RESOLVED, filter_parsed

HORIZON_MONTHS = 60
MAX_MONTHS_PAID = 120
# Enough iterations to converge to full precision for amounts from a cent to a billion.
NEWTON_STEPS = 8

_MONTHS_PAID = whole_months_between("issue_date", "last_payment_date")
# Months on book, or 0 if no payment was made or the last payment precedes the issue date.
LOAN_AGE_MONTHS = f"greatest({_MONTHS_PAID}, 0)"


def compute_vintage_curves(
    loans: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Compute the cumulative default rate per issue year at each loan age from 0 to `horizon` months."""
    counts_by_age = loans.groupBy(
        *named(
            issue_year="year(issue_date)",
            life=f"if(is_default, {LOAN_AGE_MONTHS}, NULL)",
        )
    ).count()
    vintages = counts_by_age.groupBy("issue_year").agg(
        *named(
            loan_count="sum(count)",
            defaults=f"collect_list(struct(life, count)) FILTER (WHERE life <= {horizon:d})",
        )
    )
    vintage_months = vintages.filter("issue_year IS NOT NULL").selectExpr(
        "*", f"explode(sequence(0, {horizon:d})) AS months_on_book"
    )
    running_total = "aggregate(defaults, 0L, (total, step) -> total + if(step.life <= months_on_book, step.count, 0))"
    curves = vintage_months.selectExpr(
        "issue_year",
        "months_on_book",
        "loan_count",
        f"{running_total} AS cumulative_defaults",
    )
    return curves.selectExpr(
        "*", "cumulative_defaults / loan_count AS cumulative_default_rate"
    )


def compute_survival_curves(loans: DataFrame, by: str = "grade") -> DataFrame:
    """Compute Kaplan-Meier survival curves for time to default. Loans that did not default are right-censored."""
    grouped = loans.filter("issue_date IS NOT NULL").groupBy(
        by, *named(months_on_book=LOAN_AGE_MONTHS)
    )
    counts = grouped.agg(
        *named(
            default_count="count_if(is_default)",
            censored_count="count_if(NOT is_default)",
        )
    )

    # Window partitions are small: each group now has one row per month on book.
    age_asc_window = Window.partitionBy(by).orderBy("months_on_book")
    age_desc_window = Window.partitionBy(by).orderBy(F.desc("months_on_book"))
    at_risk = (
        F.expr("sum(default_count + censored_count)")
        .over(age_desc_window)
        .alias("at_risk")
    )
    life_table = counts.select(
        by, "months_on_book", at_risk, "default_count", "censored_count"
    )
    return life_table.withColumn(
        "survival",
        F.product(F.expr("1 - default_count / at_risk")).over(age_asc_window),
    )


def filter_amortizing_loans(loans: DataFrame) -> DataFrame:
    """Return open loans whose installment and interest rate are valid for an amortization schedule."""
    return loans.filter(f"{IS_OPEN} AND installment > 0 AND {HAS_PLAUSIBLE_RATE}")


def project_runoff(loans: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Project scheduled interest, principal and closing balance of open loans by grade and future month."""
    schedule = _build_pooled_schedules(
        filter_amortizing_loans(loans),
        "outstanding_principal",
        f"int({horizon:d})",
        "grade",
    )
    return schedule.groupBy("grade", "month_no").agg(
        *named(
            interest_due="sum(opening * rate)",
            principal_due="sum(opening - closing)",
            closing_balance="sum(closing)",
        )
    )


def compute_prepayment_speeds(loans: DataFrame) -> DataFrame:
    """Compute prepayments and the annualized conditional prepayment rate (CPR) by calendar month and grade.

    A loan is active, at its scheduled balance, from the month after issue through the month of its last payment.
    """
    with_age = loans.selectExpr("*", f"{_MONTHS_PAID} AS life")
    has_schedule = f"funded_amount > 0 AND installment > 0 AND {HAS_PLAUSIBLE_RATE} AND term_months IS NOT NULL"
    eligible = filter_parsed(
        with_age, f"{has_schedule} AND life BETWEEN 1 AND {MAX_MONTHS_PAID}"
    )
    eligible = eligible.selectExpr(
        "*", "is_fully_paid AND life < term_months AS is_early"
    )
    schedule = _build_pooled_schedules(
        eligible, "funded_amount", "life", "grade", "issue_date", "is_early"
    )
    is_prepayment = "is_early AND month_no = months"
    monthly = schedule.groupBy(
        *named(year_month=year_month("add_months(issue_date, month_no)")), "grade"
    ).agg(
        *named(
            active_loans="sum(loans)",
            scheduled_balance="sum(closing)",
            prepaid_loans=f"sum(if({is_prepayment}, loans, 0))",
            prepaid_balance=f"sum(if({is_prepayment}, closing, 0))",
        )
    )
    annualized_rate = "1 - pow(1 - try_divide(prepaid_balance, scheduled_balance), 12)"
    return monthly.selectExpr("*", f"{annualized_rate} AS yearly_prepayment_rate")


def compute_realized_yields(loans: DataFrame) -> DataFrame:
    """Compute each resolved loan's `yearly_growth` (1 + annual IRR): 1.08 is 8% a year, and below 1 is a loss.

    The source has no payment history, so each loan is assumed to pay its installment monthly and all
    remaining receipts with the last payment. Loans whose receipts contradict this assumption are excluded.
    """
    resolved = loans.filter(IS_RESOLVED).selectExpr(
        "*", f"double({_MONTHS_PAID}) AS months"
    )
    cash_flows = resolved.selectExpr(
        "*", "total_payment - (months - 1) * installment AS remainder"
    )
    is_solvable = f"months BETWEEN 1 AND {MAX_MONTHS_PAID} AND funded_amount > 0 AND installment > 0"
    irr_inputs = ("funded_amount", "installment", "remainder", "months")
    estimates = filter_parsed(cash_flows, f"{is_solvable} AND remainder > 0.005")
    for estimate_expr in [
        irr_initial_guess(*irr_inputs),
        *[irr_newton_step("guess", *irr_inputs)] * NEWTON_STEPS,
    ]:
        estimates = estimates.selectExpr(
            "row_no", *irr_inputs, f"{estimate_expr} AS guess"
        )
    return estimates.selectExpr(
        "row_no", "int(months) AS months_paid", "exp(12 * guess) AS yearly_growth"
    )


def _build_pooled_schedules(
    loans: DataFrame, balance_column: str, months_expr: str, *keys: str
) -> DataFrame:
    """Build pooled amortization schedules by `keys`, with one row per pool and `month_no` up to `months_expr`.

    Each row has the pool's `opening` and `closing` balances, and its loan count in `loans`.
    Loans with the same rate and payoff month amortize like a single loan with their combined balance and
    installment, so balances are projected in closed form per pool instead of per loan.
    """
    repayment_months = months_to_repay(
        balance_column, "installment", "(interest_rate / 1200)"
    )
    payoff_month = f"greatest(ceil(least({repayment_months}, {months_expr} + 1)), 1)"
    pools = loans.groupBy(
        *keys,
        *named(
            rate="interest_rate / 1200", payoff_month=payoff_month, months=months_expr
        ),
    )
    pools = pools.agg(
        *named(
            loans="count(*)",
            balance=f"sum({balance_column})",
            payment="sum(installment)",
        )
    )

    def build_balance_expr(month: str) -> str:
        return f"if({month} < payoff_month, greatest({balance_after('balance', 'payment', 'rate', month)}, 0), 0)"

    pool_months = pools.selectExpr("*", "explode(sequence(1, months)) AS month_no")
    return pool_months.select(
        "*",
        *named(
            opening=build_balance_expr("month_no - 1"),
            closing=build_balance_expr("month_no"),
        ),
    )
