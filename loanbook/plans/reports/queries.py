"""Report queries on the loan extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.statistics import compute_correlations
from loanbook.plans.loans import read_extract, read_loans
from loanbook.plans.reports import (
    attributes,
    curves,
    defaults,
    exposure,
    losses,
    portfolio,
    valuation,
)
from loanbook.plans.reports.ledger import with_measures

_OUTCOME_COLUMNS = ("issue_date", "loan_status")
_VOLUME_COLUMNS = ("issue_date", "loan_amount", "funded_amount", "interest_rate")
_BALANCE_COLUMNS = ("loan_status", "outstanding_principal")
_SCHEDULE_COLUMNS = ("installment", "interest_rate", "term_months", "last_payment_date")
_CORRELATION_COLUMNS = (
    "loan_amount",
    "installment",
    "interest_rate",
    "annual_income",
    "dti",
    "revolving_balance",
    "revolving_utilization",
    "open_accounts",
    "total_accounts",
)


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count and default rate of matured loans by credit grade. This is the primary report."""
    return defaults.default_rates(_read_outcomes(spark, data_dir, "grade"), ["grade"])


def default_rate_by_sub_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count and default rate of matured loans by grade and sub-grade."""
    return defaults.default_rates(
        _read_outcomes(spark, data_dir, "grade", "sub_grade"), ["grade", "sub_grade"]
    )


def default_rate_by_dti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count and default rate of matured loans by debt-to-income bucket."""
    return defaults.default_rates(
        _read_outcomes(spark, data_dir, "dti"), ["dti_bucket"]
    )


def default_rate_by_local_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rates by the borrower's income decile within their ZIP code."""
    return defaults.compute_default_rates_by_local_income(
        _read_outcomes(spark, data_dir, "zip_code", "annual_income")
    )


def approx_default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate default rates and standard errors by grade from a 10% random sample of matured loans."""
    return defaults.estimate_default_rates(
        read_loans(spark, data_dir, *_OUTCOME_COLUMNS, "grade"), ["grade"]
    )


def maturity_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much recent loans understate the default rate compared with matured loans."""
    return defaults.compute_maturity_bias(_read_outcomes(spark, data_dir))


def risk_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rates for every combination of credit, borrower and product attributes, with all subtotals."""
    return defaults.compute_segment_totals(with_measures(read_loans(spark, data_dir)))


def monotone_default_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sub-grade default rates smoothed to be non-decreasing as credit quality worsens."""
    return defaults.fit_monotone_default_curve(
        _read_outcomes(spark, data_dir, "sub_grade")
    )


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's loan count, requested and funded volume, and average rate."""
    return portfolio.overview(
        with_measures(read_loans(spark, data_dir, *_VOLUME_COLUMNS))
    )


def issuance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count, volume and average rate by issue month."""
    return portfolio.issuance_trend(
        with_measures(read_loans(spark, data_dir, *_VOLUME_COLUMNS))
    )


def loss_provision_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan loss provision by grade: default probability times loss given default times exposure."""
    return losses.compute_loss_provision(
        with_measures(read_loans(spark, data_dir, *losses.LOSS_COLUMNS))
    )


def risk_adjusted_return_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime return of matured loans by grade, net of credit losses."""
    return losses.risk_adjusted_return(
        with_measures(read_loans(spark, data_dir, *losses.LOSS_COLUMNS))
    )


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative default rates by issue year and months on book, to compare vintages at the same age."""
    return curves.compute_vintage_curves(
        read_loans(spark, data_dir, *_OUTCOME_COLUMNS, "last_payment_date")
    )


def default_survival_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival curves by grade, using both matured and recent loans."""
    return curves.compute_survival_curves(
        read_loans(spark, data_dir, *_OUTCOME_COLUMNS, "last_payment_date", "grade")
    )


def runoff_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project scheduled interest, principal and balance of open loans over the next 60 months, by grade."""
    return curves.project_runoff(
        read_loans(
            spark, data_dir, *_BALANCE_COLUMNS, "grade", "installment", "interest_rate"
        )
    )


def prepayment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annualized conditional prepayment rate (CPR) by calendar month and grade."""
    return curves.compute_prepayment_speeds(
        read_loans(
            spark,
            data_dir,
            "grade",
            "funded_amount",
            *_OUTCOME_COLUMNS,
            *_SCHEDULE_COLUMNS
        )
    )


def value_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each open loan's present value and expected loss, accounting for default and prepayment."""
    return valuation.value_loans(
        read_loans(spark, data_dir, *losses.LOSS_COLUMNS, *_SCHEDULE_COLUMNS)
    )


def portfolio_loss_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the credit loss distribution of the open portfolio under correlated defaults."""
    return valuation.simulate_loss_distribution(
        read_loans(spark, data_dir, *losses.LOSS_COLUMNS)
    )


def realized_yield_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each resolved loan's internal rate of return from its funded amount and payments received."""
    return curves.compute_realized_yields(read_loans(spark, data_dir))


def zip_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ZIP codes by open exposure to show portfolio concentration."""
    return exposure.compute_concentration(
        read_loans(spark, data_dir, *_BALANCE_COLUMNS, "zip_code")
    )


def top_exposures_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a watch list of the five largest open loans per ZIP code."""
    return exposure.build_watch_list(
        read_loans(spark, data_dir, *_BALANCE_COLUMNS, "zip_code")
    )


def link_repeat_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loans by likely borrower using record linkage."""
    return exposure.link_borrowers(read_extract(spark, data_dir))


def repeat_borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open exposure and default count of each likely borrower with multiple loans."""
    return exposure.summarize_repeat_borrowers(
        read_extract(spark, data_dir), link_repeat_borrowers(spark, data_dir)
    )


def attribute_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between the numeric loan and borrower attributes."""
    correlations = compute_correlations(
        read_loans(spark, data_dir, *_CORRELATION_COLUMNS), _CORRELATION_COLUMNS
    )
    return correlations.toDF(
        "attribute_a", "attribute_b", "loan_count", "pearson", "spearman"
    )


def attribute_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower attribute's information value for separating defaulted from repaid loans."""
    return attributes.compute_information_values(read_loans(spark, data_dir))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure population drift between recent vintages and the matured loans used to compute default rates."""
    return attributes.compute_population_stability(read_loans(spark, data_dir))


def rate_ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and KS per vintage for interest rate as a predictor of default."""
    return attributes.compute_rate_ranking_metrics(
        read_loans(spark, data_dir, *_OUTCOME_COLUMNS, "interest_rate")
    )


def _read_outcomes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return with_measures(read_loans(spark, data_dir, *_OUTCOME_COLUMNS, *columns))
