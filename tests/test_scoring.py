"""Tests for the scoring models: holdout accuracy, data leakage, persistence and edge cases."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanbook.functions.risk import OPEN_STATUSES
from loanbook.operators.regression import Regression
from loanbook.plans.history.lifetime import (
    compute_absorption_probabilities,
    build_transition_matrix,
)
from loanbook.plans.loans import parse_and_classify_loans, read_extract, read_loans
from loanbook.plans.scoring import (
    default_risk,
    outliers,
    pricing,
    provision,
    scorecard,
    segments,
)
from loanbook.plans.scoring.predictors import with_predictors
from tests import books
from tests.support import QUERIES, assert_same_rows, submit_checks, select_from

FACT_COLUMNS_SQL = (
    "row_no, year(issue_date) AS year, is_matured IS TRUE AS is_matured, is_resolved, is_default, "
    "is_open IS TRUE AS is_open, interest_rate, dti, term_months, annual_income, loan_amount, "
    "revolving_utilization, issue_date > max(issue_date) OVER () - INTERVAL 12 MONTH AS is_new, "
    "if(is_default AND funded_amount > total_received_principal, "
    "recoveries / (funded_amount - total_received_principal), NULL) AS recovered"
)
FACT_COLUMN_NAMES = "row_no year matured resolved bad open rate dti term income amount use new recovered".split()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def truth(data_dir):
    return pd.DataFrame(
        select_from("extract_loans", FACT_COLUMNS_SQL, data_dir),
        columns=FACT_COLUMN_NAMES,
    ).set_index("row_no")


@pytest.fixture
def loans(spark, data_dir):
    return read_loans(spark, data_dir)


def join_ground_truth(result_df, truth):
    return result_df.toPandas().set_index("row_no", verify_integrity=True).join(truth)


def auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def rescore_loans(spark, output_dir, raw_df):
    model = Regression.load(spark, str(Path(output_dir, "model")))
    return with_predictors(parse_and_classify_loans(raw_df), "row_no").selectExpr(
        "row_no", model.prediction
    )


def test_default_model_beats_interest_rate_baseline_on_holdout(
    spark, data_dir, loans, truth, tmp_path
):
    result_df = default_risk.train_default_model(loans, str(tmp_path))
    scores = join_ground_truth(result_df, truth)
    assert (
        len(scores) == len(truth)
        and (scores.in_training == (scores.matured & scores.resolved)).all()
    )
    train = scores[scores.in_training]
    holdout = scores[~scores.in_training & scores.resolved]
    assert train.default_probability.mean() == pytest.approx(
        train.bad.mean(), abs=0.001
    )
    with_rate = holdout[holdout.rate.notna()]
    assert auc(with_rate.default_probability, with_rate.bad) > auc(
        with_rate.rate, with_rate.bad
    )

    metrics = (
        spark.read.parquet(str(tmp_path / "quality")).where("NOT in_training").first()
    )
    assert metrics.auc == pytest.approx(
        auc(holdout.default_probability, holdout.bad), abs=0.001
    )
    outcome_columns = (
        "loan_status",
        "out_prncp",
        "total_pymnt",
        "total_rec_prncp",
        "recoveries",
        "last_pymnt_d",
    )
    masked_df = read_extract(spark, data_dir).withColumns(
        dict.fromkeys(outcome_columns, F.lit("0"))
    )
    assert_same_rows(
        rescore_loans(spark, tmp_path, masked_df), result_df.drop("in_training")
    )


def test_backtest_trains_only_on_prior_years(spark, loans, truth, tmp_path):
    scores = join_ground_truth(default_risk.backtest(loans, str(tmp_path)), truth)
    years = truth[truth.matured & truth.resolved].year
    test_years = sorted(set(years))[-3:]
    assert len(scores) == years.isin(test_years).sum()
    assert dict(zip(scores.test_year, scores.training_loans)) == {
        year: (years < year).sum() for year in test_years
    }
    assert auc(scores.default_probability, scores.is_default) >= 0.65
    assert spark.read.parquet(str(tmp_path / "quality")).count() == 3

    flipped_df = loans.withColumn(
        "is_default", F.expr(f"is_default != (year(issue_date) = {test_years[1]})")
    )
    flipped_scores = join_ground_truth(
        default_risk.backtest(flipped_df, str(tmp_path)), truth
    )
    max_diff = (
        (flipped_scores.default_probability - scores.default_probability)
        .abs()
        .groupby(scores.test_year)
        .max()
    )
    assert list(max_diff > 1e-9) == [False, False, True]


def test_odds_ratios_match_maximum_likelihood_estimates(spark, data_dir, truth):
    train = truth.query(
        "matured and resolved and 0 <= rate <= 40 and 0 <= dti <= 100 and term == term and income > 0"
    )
    design = np.column_stack(
        [np.ones(len(train)), train.rate, train.dti, train.term, np.log(train.income)]
    )
    weights = np.zeros(5)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ weights))
        weights += np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design, design.T @ (train.bad - probs)
        )
    factors = ["intercept", "interest_rate", "dti", "term_months", "log_income"]
    expected = [
        (factor, ratio, len(train))
        for factor, ratio in zip(factors, np.exp(weights).tolist())
    ]
    assert_same_rows(QUERIES["default_odds_ratios"](spark, data_dir), expected)


def test_recovery_model_beats_training_mean_baseline(
    spark, data_dir, loans, truth, tmp_path
):
    result_df = provision.train_recovery_model(loans, str(tmp_path))
    scores = join_ground_truth(result_df, truth)
    assert (
        len(scores) == truth.recovered.count()
        and (scores.in_training == scores.matured).all()
    )
    assert np.allclose(scores.recovery_rate, scores.recovered.clip(0, 1))
    holdout = scores[~scores.in_training]
    train_mean = scores[scores.in_training].recovery_rate.mean()
    mse, baseline_mse = (
        ((holdout.recovery_rate - pred) ** 2).mean()
        for pred in (holdout.predicted_rate, train_mean)
    )
    assert mse <= 0.9 * baseline_mse
    rescored_df = rescore_loans(spark, tmp_path, read_extract(spark, data_dir)).join(
        result_df, "row_no", "left_semi"
    )
    assert_same_rows(rescored_df, result_df.select("row_no", "predicted_rate"))


def test_rate_model_beats_training_mean_baseline(loans, truth, tmp_path):
    scores = join_ground_truth(pricing.train_rate_model(loans, str(tmp_path)), truth)
    rates_by_is_new = truth[truth.rate.between(0, 40)].groupby("new").rate
    assert len(scores) == rates_by_is_new.size()[True]
    assert (
        scores.rate_gap.abs().mean()
        <= 0.75 * (scores.rate - rates_by_is_new.mean()[False]).abs().mean()
    )
    terms = {
        term.name
        for term in Regression.load(loans.sparkSession, str(tmp_path / "model")).terms
    }
    assert not terms & {"rate", "sub_grade_rank"}


def test_modeled_provisions_reflect_risk_tiers_and_historical_losses(loans, truth):
    scores = join_ground_truth(provision.provision_loans(loans), truth)
    assert len(scores) == truth.open.sum()
    prob_by_tier = scores.groupby("credit_risk_tier").default_probability.mean()
    assert prob_by_tier.low_risk < prob_by_tier.moderate_risk < prob_by_tier.high_risk
    train = truth[truth.matured & truth.resolved]
    assert scores.default_probability.mean() == pytest.approx(
        train.bad.mean(), abs=0.05
    )
    assert scores.loss_given_default.mean() == pytest.approx(
        1 - train.recovered.clip(0, 1).mean(), abs=0.1
    )
    assert np.allclose(
        scores.provision,
        scores.exposure * scores.default_probability * scores.loss_given_default,
    )


def test_segment_clustering_converges_with_low_inertia(spark, loans, truth, tmp_path):
    assigned = join_ground_truth(
        segments.segment_borrowers(loans, str(tmp_path)), truth
    )
    assert len(assigned) == len(
        truth.query("income > 0 and amount > 0 and 0 <= dti <= 100 and 0 <= use <= 150")
    )
    points = np.column_stack(
        [np.log(assigned.income), np.log(assigned.amount), assigned.dti, assigned.use]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[assigned.segment == segment_id].mean(axis=0) for segment_id in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(points)), assigned.segment].sum()
        <= 0.55 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == assigned.segment).mean() >= 0.95
    stored_df = spark.read.parquet(str(tmp_path / "segments")).select(
        "segment", "loan_count"
    )
    assert_same_rows(stored_df, Counter(assigned.segment.tolist()).items())


def test_scorecard_ranks_holdout_loans_and_returns_reason_codes(
    spark, data_dir, loans, truth, tmp_path
):
    result_df = scorecard.train_scorecard(loans, str(tmp_path))
    scores = join_ground_truth(result_df, truth)
    train = scores[scores.in_training]
    holdout = scores[~scores.in_training & scores.resolved]
    assert len(scores) == len(truth) and auc(-holdout.score, holdout.bad) >= 0.65
    assert train.default_probability.mean() == pytest.approx(train.bad.mean(), abs=0.01)

    model = scorecard.Scorecard.load(spark, str(tmp_path / "model"))
    assert_same_rows(QUERIES["scorecard_points"](spark, data_dir), model.table(spark))
    bands = pd.DataFrame(model.bands)
    mean_points = (bands.points * bands.loan_count).groupby(
        bands.attribute
    ).sum() / len(train)
    predicates = (f"({band.condition}) IS TRUE" for band in model.bands)
    for row_no, *band_mask in (
        with_predictors(loans, "row_no").selectExpr("row_no", *predicates).take(300)
    ):
        loan_points = (
            bands[band_mask].set_index("attribute", verify_integrity=True).points
        )
        deltas = (loan_points - mean_points).sort_values()
        assert deltas.notna().all() and loan_points.sum() == scores.score[row_no]
        assert list(scores.loc[row_no, "reason_1":"reason_3"].dropna()) == list(
            deltas[deltas < 0].index[:3]
        )


def test_scores_and_ranks_are_independent_of_partitioning(spark, loans, tmp_path):
    def run_scoring(num_partitions):
        repartitioned_df = loans.repartition(num_partitions, "row_no")
        output_dir = tmp_path / str(num_partitions)
        scores = sorted(
            scorecard.train_scorecard(repartitioned_df, str(output_dir)).collect()
        )
        queue = sorted(
            outliers.build_review_queue(
                outliers.score_applications(repartitioned_df)
            ).collect()
        )
        return scores, scorecard.Scorecard.load(spark, str(output_dir / "model")), queue

    assert run_scoring(1) == run_scoring(4) == run_scoring(17)


def test_multivariate_outlier_ranks_first_in_review_queue(spark):
    rng = np.random.default_rng(8)

    def make_row(income, amount, **overrides):
        base_values = {
            "dti": 18,
            "revol_bal": 9_000,
            "revol_util": 50,
            "open_acc": 10,
            "total_acc": 40,
        }
        fields = {
            name: str(round(value * rng.uniform(0.7, 1.3)))
            for name, value in base_values.items()
        }
        fields["earliest_cr_line"] = f"Jan-{rng.integers(1995, 2005)}"
        return books.make_loan(
            annual_inc=str(income), loan_amnt=str(amount), **(fields | overrides)
        )

    inliers = [
        make_row(income, income // rng.uniform(4, 6))
        for income in rng.integers(20_000, 200_000, 500)
    ]
    anomalies = [
        make_row(21_000, 38_000),
        make_row(90_000, 18_000, pub_rec_bankruptcies="2"),
        make_row("n/a", 38_000),
    ]
    queue_df = outliers.build_review_queue(
        outliers.score_applications(
            parse_and_classify_loans(books.extract(spark, anomalies + inliers))
        )
    )
    assert sorted(row.review_rank for row in queue_df.collect()) == list(range(1, 504))
    outlier, contradictory = sorted(queue_df.where("needs_review").collect())
    assert (outlier.review_rank, outlier.row_no) == (
        1,
        1,
    ) and outlier.main_attribute in ("annual_income", "loan_amount")
    assert (
        not outlier.has_extreme_value
        and not 1 / 5 < outlier.stated_value / outlier.expected_value < 5
    )
    assert (contradictory.row_no, contradictory.contradictions) == (
        2,
        "more_bankruptcies_than_public_records",
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_lifetime_default_probability_matches_iterated_markov_chain(
    spark, data_dir, tmp_path, tables
):
    input_dir = (
        data_dir
        if tables == "sample"
        else books.write_tables(tmp_path, books.generate_test_tables())
    )
    predicate = f"from_status IN {OPEN_STATUSES} AND to_status <> 'unknown'"
    counts_by_tier = defaultdict(
        lambda: {status: Counter() for status in OPEN_STATUSES}
    )
    for tier, source, target in select_from(
        "monthly_moves",
        "credit_risk_tier, from_status, to_status",
        input_dir,
        predicate,
    ):
        counts_by_tier[tier][source][target] += 1

    def advance_one_month(default_probs, transition_counts):
        return default_probs | {
            source: sum(
                count * default_probs[target] for target, count in targets.items()
            )
            / targets.total()
            for source, targets in transition_counts.items()
            if targets
        }

    expected = []
    for tier, counts in counts_by_tier.items():
        probs = [{**dict.fromkeys([*OPEN_STATUSES, "paid"], 0.0), "default": 1.0}]
        for _ in range(20_000):
            probs.append(advance_one_month(probs[-1], counts))
        expected += [
            (tier, status, counts[status].total(), probs[12][status], probs[-1][status])
            for status in counts
        ]
    assert_same_rows(
        QUERIES["lifetime_default_probability"](spark, input_dir), expected
    )


def test_states_in_closed_cycle_have_zero_default_probability():
    counts = np.zeros((5, 5), dtype=int)
    counts[0, 1] = counts[1, 0] = counts[2, 0] = counts[2, 4] = 3
    assert compute_absorption_probabilities(
        build_transition_matrix(counts), 4
    ).tolist() == [0, 0, 0.5, 0, 1]


SANITY_CHECKS = {
    "default_probability_model": "default_probability BETWEEN 0 AND 1",
    "default_model_backtest": "default_probability BETWEEN 0 AND 1",
    "default_odds_ratios": "odds_ratio > 0 OR loans_used = 0",
    "recovery_rate_model": "predicted_rate BETWEEN 0 AND 1",
    "modeled_loss_provision": "provision BETWEEN 0 AND exposure",
    "interest_rate_model": "abs(predicted_rate) < 100",
    "borrower_segments": "segment BETWEEN 0 AND 5",
    "credit_scorecard": "score BETWEEN 0 AND 1200",
    "scorecard_points": "default_count <= loan_count",
    "unusual_applications": "anomaly_score BETWEEN 0 AND 1e12",
}


@pytest.fixture(scope="module", params=["odd rows", "one loan"])
def book(request):
    return request.param


@pytest.fixture(scope="module")
def sane_counts(request, spark, tmp_path_factory, book):
    tables = (
        books.generate_test_tables()
        if book == "odd rows"
        else {"loan_extract": books.make_extract_table([books.make_loan()])}
    )
    input_dir = books.write_tables(tmp_path_factory.mktemp("book"), tables)

    def count_total_and_valid_rows(name):
        return (
            QUERIES[name](spark, input_dir)
            .selectExpr("count(*)", f"count_if({SANITY_CHECKS[name]})")
            .first()
        )

    return submit_checks(request, count_total_and_valid_rows)


@pytest.mark.parametrize("name", SANITY_CHECKS)
def test_models_return_valid_output_for_edge_case_datasets(sane_counts, book, name):
    total_count, valid_count = sane_counts[name].result()
    assert valid_count == total_count and (total_count > 0 or book == "one loan")
