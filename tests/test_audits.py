"""Tests for audits and reports on small portfolios with hand-calculated results. All loans are synthetic."""

from datetime import datetime
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest

from loanbook.plans.history.states import compute_status_drift
from loanbook.plans.loans import parse_and_classify_loans
from loanbook.plans.quality import declared
from loanbook.plans.quality.repair import repair_star
from loanbook.plans.reports.exposure import link_borrowers, summarize_repeat_borrowers
from loanbook.plans.reports.valuation import simulate_loss_distribution
from loanbook.sources.tables import create_small_df
from tests import books
from tests.books import make_loan
from tests.support import QUERIES, assert_matches_sql, assert_same_rows


def reports(spark, loans):
    rows = [
        {"report_id": i, "load_no": 1, "reported_at": datetime(2025, 1, 1), **loan}
        for i, loan in enumerate(loans)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, books.REPORTS_SCHEMA))


def test_report_updates_only_uniquely_matched_active_loan(spark):
    paid = make_loan(out_prncp="0")
    current = make_loan(loan_status="Current", out_prncp="900")
    other_grade = current | {"grade": "C"}
    duplicate = current | {"dti": "1", "out_prncp": "50"}
    late = {"loan_status": "Late (16-30 days)", "out_prncp": "800"}
    extract = books.extract(spark, [paid, current, other_grade, duplicate, duplicate])
    drift = compute_status_drift(
        extract, reports(spark, [current | late, duplicate | late])
    )
    expected = [
        ("paid", "paid", 1, 0.0, 0.0),
        ("current", "late", 1, 900.0, 800.0),
        ("current", "current", 1, 900.0, 900.0),
        ("current", "ambiguous", 2, 100.0, 100.0),
    ]
    assert_same_rows(drift, expected)


def test_distinguishes_repeat_borrowers_from_duplicate_rows(spark):
    defaulted = make_loan(loan_status="Charged Off")
    repeat_loan = make_loan(
        loan_status="Current", out_prncp="700", issue_d="Jan-2024", annual_inc="99000"
    )
    new_zip_loan = repeat_loan | {"zip_code": "999xx", "out_prncp": "50"}
    duplicate = make_loan(earliest_cr_line="Jan-1970")
    unrelated = make_loan(earliest_cr_line="Jan-1980")
    raw = books.extract(
        spark, [defaulted, duplicate, repeat_loan, duplicate, new_zip_loan, unrelated]
    )
    assert_same_rows(
        summarize_repeat_borrowers(raw, link_borrowers(raw)),
        [(1, 3, 3, 1, 2, 750.0), (2, 2, 1, 0, 0, 0.0)],
    )


def test_declared_rules_match_reference_sql_with_multiple_passes(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(declared, "RULES_PER_PASS", 10)
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        QUERIES["run_declared_checks"](spark, data_dir), "run_declared_checks", data_dir
    )


def test_repair_quarantines_orphaned_and_conflicting_rows(spark, tmp_path):
    fact_rows = [("a", "k", 2.0), ("a", "k", 1.0), ("b", "k", 3.0)]
    fact_df = create_small_df(spark, fact_rows, "loan_id string, id string, x double")
    home_rows = [
        ("k", "a", "TX"),
        ("k", "a", None),
        ("k", "b", "NY"),
        ("k", "b", "CA"),
        ("k", "c", "OH"),
        ("k", None, "OH"),
    ]
    homes_df = create_small_df(
        spark, home_rows, "id string, loan_id string, state string"
    )
    output_tables = repair_star(fact_df, {"homes": homes_df}, str(tmp_path))
    joined_df = (
        output_tables["facts"]
        .join(output_tables["homes"], "id")
        .select("x", "legacy_rows", "state")
    )
    assert_same_rows(joined_df, [(1.0, 2, "TX"), (2.0, 2, "TX"), (3.0, 2, None)])
    reasons = ["disagreement"] * 2 + ["no_fact_row"] * 2
    assert_same_rows(
        output_tables["quarantined_homes"],
        [(*row, reason) for row, reason in zip(home_rows[2:], reasons)],
    )
    assert_same_rows(output_tables["check_report"].select("status"), [("pass",)] * 3)


@pytest.mark.parametrize("size", [3, 150])
def test_loss_distribution_matches_loan_level_monte_carlo(spark, size):
    rng = np.random.default_rng(size)
    charged_off = {
        "loan_status": "Charged Off",
        "total_rec_prncp": "0",
        "recoveries": "2000",
    }
    closed_loans = (
        [make_loan(grade="A", **charged_off)]
        + [make_loan(grade="A")] * 19
        + [make_loan(grade="E", **charged_off)] * 3
        + [make_loan(grade="E")] * 7
    )
    grades = rng.choice(["A", "E"], size)
    balances = rng.lognormal(8, 0.7, size).round(2)
    active_loans = [
        make_loan(
            grade=grade,
            out_prncp=str(balance),
            loan_status="Current",
            issue_d="Dec-2024",
        )
        for grade, balance in zip(grades, balances)
    ]
    default_thresholds = np.where(
        grades == "A", NormalDist().inv_cdf(0.05), NormalDist().inv_cdf(0.3)
    )
    asset_values = 0.1**0.5 * rng.normal(size=(300_000, 1)) + 0.9**0.5 * rng.normal(
        size=(300_000, size)
    )
    losses = np.sort((asset_values < default_thresholds) @ (0.8 * balances))
    for row in simulate_loss_distribution(
        parse_and_classify_loans(books.extract(spark, closed_loans + active_loans))
    ).collect():
        tail_losses = losses[-len(losses) // row.one_in :]
        assert row[1:3] == pytest.approx(
            (size, 0.8 * balances @ np.where(grades == "A", 0.05, 0.3))
        )
        assert row[3:] == pytest.approx(
            (tail_losses[0], tail_losses.mean()), rel=0.05, abs=0.8 * balances.max()
        )
