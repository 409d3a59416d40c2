"""Tests for the CLI and its exit codes. All loan data is synthetic."""

import pyarrow.parquet as pq
import pytest

from loanbook import cli
from tests import books
from tests.books import make_loan

CLEAN_LOANS = [
    make_loan(dti=str(i), loan_status="Charged Off" if i % 3 else "Fully Paid")
    for i in range(12)
]
CLEAN_LOANS.append(make_loan(issue_d="Dec-2024"))


@pytest.fixture
def run(spark, tmp_path):
    books.write_loan_file(tmp_path / "clean.csv", CLEAN_LOANS)
    books.write_loan_file(
        tmp_path / "dirty.csv", [*CLEAN_LOANS, make_loan(int_rate="99%")]
    )
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_exit_code_reflects_check_failures(run, capsys):
    assert run("refresh --source @clean.csv --warehouse @w --sample-size 5") == cli.OK
    assert capsys.readouterr().out.count("model_rows=5 ") == 17
    assert (
        run("refresh --source @dirty.csv --warehouse @w --full-refresh")
        == cli.CHECK_FAILED
    )
    assert run("validate --warehouse @w") == cli.CHECK_FAILED


def test_stages_run_individually(run, spark, tmp_path):
    assert (
        run(
            "load --source @clean.csv --warehouse @w --publish-to @copy --publish-option compression gzip"
        )
        == cli.OK
    )
    for job in ("build", "validate", "violations", "dashboard"):
        assert run(f"{job} --warehouse @w") == cli.OK
    for job in ("quarantine", "explore", "upsert"):
        assert run(f"{job} --raw @w/raw_loans --output @{job}") == cli.OK
    for job in (
        "convert --output @typed",
        "sift --output @sifted",
        "profile --limit 5",
    ):
        assert run(f"{job} --source @clean.csv") == cli.OK
    assert spark.read.json(str(tmp_path / "copy" / "*.gz")).count() == 12


def test_publish_uses_session_config_and_verifies_output(run, tmp_path, configure):
    books.write_tables(tmp_path / "data", books.generate_test_tables())
    assert run("publish --raw @data/loan_extract.parquet") == cli.OK
    configure({"spark.loanbook.publish.location": str(tmp_path / "copy")})
    configure({"spark.loanbook.publish.option.compression": "gzip"})
    assert run("publish --raw @data/loan_extract.parquet") == cli.OK
    assert list(tmp_path.glob("copy/*.json.gz"))
    assert (
        run(
            "publish --raw @data/loan_extract.parquet --publish-to @lossy --publish-format csv"
        )
        == cli.CHECK_FAILED
    )
    assert (
        run("publish --raw @data/loan_extract.parquet --publish-to @data")
        == cli.BAD_INPUT
    )


@pytest.mark.parametrize("kind", ["default", "scorecard"])
def test_saved_model_scores_new_files(run, spark, tmp_path, kind):
    assert run(f"train {kind} --raw @clean.csv --csv --output @model") == cli.OK
    assert (
        run(f"score {kind} --raw @dirty.csv --csv --model @model --output @scores")
        == cli.OK
    )
    assert spark.read.parquet(str(tmp_path / "scores")).count() == len(CLEAN_LOANS) + 1


def test_check_stream_and_query_commands(run, tmp_path, capsys):
    books.write_tables(tmp_path / "data", books.generate_test_tables())
    assert (
        run(
            "check --raw @data/loan_extract.parquet --rules @data/quality_rules.parquet"
        )
        == cli.CHECK_FAILED
    )
    assert (
        run("stream quality --source @data/loan_loads.parquet --output @monitor")
        == cli.OK
    )
    assert run("query portfolio_overview --data @data --output @overview") == cli.OK
    assert pq.read_table(tmp_path / "overview").num_rows == 1
    assert run("queries") == cli.OK
    assert "default_rate_by_grade: The headline report" in capsys.readouterr().out


def test_bad_input_and_job_failure_have_distinct_exit_codes(run):
    assert run("load --source @absent.csv --warehouse @w") == cli.BAD_INPUT
    assert run("validate --warehouse @w") == cli.BAD_INPUT
    assert run("quarantine --raw @clean.csv --output @q") == cli.JOB_FAILED
