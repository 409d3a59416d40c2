"""Queries that train models on the loan extract in a data directory. Artifacts go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.plans.loans import read_loans
from loanbook.plans.scoring import (
    default_risk,
    outliers,
    pricing,
    provision,
    scorecard,
    segments,
)
from loanbook.sources.scratch import create_scratch_dir


def default_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's probability of default from data known at origination."""
    return default_risk.train_default_model(
        read_loans(spark, data_dir), create_scratch_dir(spark, "model")
    )


def default_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the default model out of time on three vintages, training only on earlier vintages for each."""
    return default_risk.backtest(
        read_loans(spark, data_dir), create_scratch_dir(spark, "model")
    )


def default_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default odds ratios for rate, debt-to-income, term and income, each adjusted for the others."""
    return default_risk.compute_odds_ratios(read_loans(spark, data_dir))


def recovery_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted recovery rate for each charged-off loan."""
    return provision.train_recovery_model(
        read_loans(spark, data_dir), create_scratch_dir(spark, "model")
    )


def modeled_loss_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each open loan's provision from its predicted default probability and loss given default."""
    return provision.provision_loans(read_loans(spark, data_dir))


def interest_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rate of each loan issued in the last year with the rate predicted from earlier pricing."""
    return pricing.train_rate_model(
        read_loans(spark, data_dir), create_scratch_dir(spark, "model")
    )


def borrower_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster borrowers into six segments by income, loan amount, debt-to-income and revolving utilization."""
    return segments.segment_borrowers(
        read_loans(spark, data_dir), create_scratch_dir(spark, "model")
    )


def credit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a scorecard and return each loan's score and reason codes."""
    return scorecard.train_scorecard(
        read_loans(spark, data_dir), create_scratch_dir(spark, "model")
    )


def scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard table: each attribute's bands with their loan counts, default counts and points."""
    examples = default_risk.prepare_default_dataset(
        read_loans(spark, data_dir), to_score="false"
    )
    return scorecard.fit_scorecard(examples).table(spark)


def unusual_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all loans by the anomaly score of their stated income, debts and credit history."""
    return outliers.build_review_queue(
        outliers.score_applications(read_loans(spark, data_dir))
    )
