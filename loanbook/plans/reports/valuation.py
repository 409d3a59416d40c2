"""Valuation of open loans and simulation of the portfolio's credit loss distribution."""

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from loanbook.functions.sql import literal, named, named_struct
from loanbook.operators.joins import join_null_safe
from loanbook.plans.loans import IS_OPEN
from loanbook.plans.reports.curves import (
    HORIZON_MONTHS,
    LOAN_AGE_MONTHS,
    filter_amortizing_loans,
)
from loanbook.plans.reports.ledger import with_measures
from loanbook.plans.reports.losses import compute_loss_provision
from loanbook.sources.scratch import temporary_table
from loanbook.sources.tables import create_small_df

MONTHLY_DISCOUNT_RATE = 0.005

# Share of the variance in a borrower's asset value explained by the systematic factor.
ASSET_CORRELATION = 0.1
RETURN_PERIODS = (2, 10, 20, 100, 1000)
NUM_SCENARIOS = 100_000


def value_loans(
    loans: DataFrame,
    discount_rate: float = MONTHLY_DISCOUNT_RATE,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Compute each open loan's present value and its expected loss over 12 and `horizon` months.

    Each month, a surviving loan defaults, prepays or pays as scheduled, at the portfolio's historical rates
    for its grade and age. Any balance remaining at the horizon is treated as repaid at that point.
    """
    loans_with_age = loans.selectExpr("*", f"{LOAN_AGE_MONTHS} AS life")
    lgd_by_grade = compute_loss_provision(with_measures(loans)).select(
        "grade", "loss_given_default"
    )
    # One row per grade and age in months. Materialize it so Spark can broadcast it if its actual size allows.
    assumptions = temporary_table(
        join_null_safe(
            _compute_forward_hazard_rates(loans_with_age, horizon),
            lgd_by_grade,
            ["grade"],
        )
    )

    accrued_balance = "so_far.balance * (1 + interest_rate / 1200)"
    payment = f"least(installment, {accrued_balance})"
    survival_rate = "(1 - chance.defaults - chance.prepays)"
    loss = "so_far.running * chance.defaults * so_far.balance * loss_given_default"
    cash_flow = f"so_far.running * ((1 - {survival_rate}) * so_far.balance + {survival_rate} * {payment}) - {loss}"
    discount_base = literal(1.0 + discount_rate)
    initial_state = named_struct(
        balance="outstanding_principal",
        running="1D",
        early_loss="0D",
        loss="0D",
        value="0D",
    )
    next_state = named_struct(
        balance=f"{accrued_balance} - {payment}",
        running=f"so_far.running * {survival_rate}",
        early_loss=f"so_far.early_loss + if(chance.month <= 12, {loss}, 0)",
        loss=f"so_far.loss + {loss}",
        value=f"so_far.value + ({cash_flow}) / pow({discount_base}, chance.month)",
    )
    amortizing_loans = join_null_safe(
        filter_amortizing_loans(loans_with_age), assumptions, ["grade", "life"]
    )
    projected = amortizing_loans.selectExpr(
        "*",
        f"aggregate(chances, {initial_state}, (so_far, chance) -> {next_state}) AS last",
    )
    return projected.selectExpr(
        "row_no",
        "outstanding_principal AS exposure",
        "last.early_loss AS expected_loss_12m",
        "last.loss AS expected_loss",
        f"last.value + last.running * last.balance / pow({discount_base}, {horizon:d}) AS present_value",
    )


def simulate_loss_distribution(
    loans: DataFrame, correlation: float = ASSET_CORRELATION, seed: int = 0
) -> DataFrame:
    """Simulate the open portfolio's value at risk and expected shortfall for each return period (`one_in`).

    Defaults are correlated through a single systematic factor (Vasicek, 2002). Loans with similar default
    probability and loss are pooled, and each pool's default count is sampled at evenly spaced quantiles
    of the factor. Probability and loss are both binned on a log scale, which bounds the number of pools
    for any portfolio.
    """
    risk_by_grade = (
        compute_loss_provision(with_measures(loans))
        .filter("default_probability IS NOT NULL")
        .drop("exposure")
    )
    loan_risks = join_null_safe(
        loans.filter(IS_OPEN), temporary_table(risk_by_grade), ["grade"]
    ).selectExpr(
        "default_probability AS chance",
        "outstanding_principal * least(greatest(loss_given_default, 0), 1) AS loss",
    )
    pools = loan_risks.groupBy(
        *named(risk="rint(ln(chance) * 100)", size="floor(log(1.5, loss))")
    )
    pools = pools.agg(
        *named(
            loans="count(*)",
            chance="avg(chance)",
            loss="avg(loss)",
            expected="sum(chance * loss)",
        )
    )
    pools = pools.orderBy("risk", "size").collect()

    normal = NormalDist()
    rng = np.random.default_rng(seed)
    systematic_factor = np.array(
        [normal.inv_cdf((i + 0.5) / NUM_SCENARIOS) for i in range(NUM_SCENARIOS)]
    )
    grid = np.linspace(-8, 8, 16_001)
    cdf_values = np.array([normal.cdf(point) for point in grid])
    losses = np.zeros(NUM_SCENARIOS)
    for pool in pools:
        # Round away floating-point noise from Spark's summation order so that samples are reproducible.
        default_probability = float(np.float32(pool.chance))
        loss = float(f"{pool.loss:.7g}")
        if 0 < default_probability < 1:
            idiosyncratic_threshold = (
                normal.inv_cdf(default_probability)
                - correlation**0.5 * systematic_factor
            ) / (1 - correlation) ** 0.5
            default_probability = np.interp(idiosyncratic_threshold, grid, cdf_values)
        losses += loss * rng.binomial(pool.loans, default_probability, NUM_SCENARIOS)
    losses.sort()

    portfolio_totals = sum(pool.loans for pool in pools), sum(
        (pool.expected for pool in pools), 0.0
    )
    tails = ((period, NUM_SCENARIOS // period) for period in RETURN_PERIODS)
    rows = [
        (period, *portfolio_totals, losses[-tail_size - 1], losses[-tail_size:].mean())
        for period, tail_size in tails
    ]
    schema = "one_in int, loan_count bigint, expected_loss double, value_at_risk double, expected_shortfall double"
    return create_small_df(loans.sparkSession, rows, schema)


def _compute_forward_hazard_rates(loans_with_age: DataFrame, horizon: int) -> DataFrame:
    """Compute forward monthly default and prepayment hazard rates (`chances`) by grade and loan age (`life`)."""
    has_issue_date = "issue_date IS NOT NULL"
    life_table = loans_with_age.groupBy("grade", "life").agg(
        *named(
            at_risk=f"greatest(sum(count_if({has_issue_date})) OVER (PARTITION BY grade ORDER BY life DESC), 1)",
            defaulted=f"count_if({has_issue_date} AND is_default)",
            prepaid=f"count_if({has_issue_date} AND is_fully_paid AND term_months > life)",
        )
    )
    forward_window = f"OVER (PARTITION BY grade ORDER BY life RANGE BETWEEN CURRENT ROW AND {horizon:d} FOLLOWING)"
    rates = f"collect_list((life, (defaulted / at_risk AS defaults, prepaid / at_risk AS prepays))) {forward_window}"
    monthly_hazards = named_struct(
        month="m",
        **{
            name: f"coalesce(rates[life + m - 1].{name}, 0)"
            for name in ("defaults", "prepays")
        },
    )
    rates_by_age = life_table.selectExpr(
        "grade", "life", f"map_from_entries({rates}) AS rates"
    )
    return rates_by_age.selectExpr(
        "grade",
        "life",
        f"transform(sequence(1, {horizon:d}), m -> {monthly_hazards}) AS chances",
    )
