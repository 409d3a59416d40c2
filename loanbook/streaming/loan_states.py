"""Jobs that track per-loan state from a stream of duplicate, late and corrected reports.

Spark's state store holds the effective report for each loan, so a micro-batch updates only
the loans it contains, and results do not depend on arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanbook.functions.hashing import LOAN_HASH
from loanbook.functions.sql import named
from loanbook.operators.incremental import get_latest_per_key
from loanbook.operators.regression import Regression
from loanbook.plans.history.states import REPORT_ORDER, parse_reports
from loanbook.plans.loans import classify, parse_loans
from loanbook.plans.reports.ledger import DEFAULT_RATE
from loanbook.plans.scoring.predictors import with_predictors
from loanbook.sources import folders
from loanbook.sources.batches import BatchedTable, KeyedTable
from loanbook.streaming.changes import build_changelog
from loanbook.streaming.runner import StreamJob, add_to_totals, create_seed_stream

_REPORT_SCHEMA = "loan_hash string, report_id bigint, reported_at timestamp_ntz"


def latest_states(reports: DataFrame, folder: str) -> StreamJob:
    """Maintain `loan_states`: each loan's status, balance and total payments as of its latest report."""
    schema = f"{_REPORT_SCHEMA}, risk_status string, outstanding_principal double, total_payment double"
    states = KeyedTable(
        reports.sparkSession, folders.child(folder, "loan_states"), schema, "loan_hash"
    )
    parsed_reports = parse_reports(reports).select(*StructType.fromDDL(schema).names)
    updates = get_latest_per_key(parsed_reports, ["loan_hash"], REPORT_ORDER)
    return StreamJob(folder, updates, states, states.merge, states.read)


def default_rates(reports: DataFrame, folder: str) -> StreamJob:
    """Maintain `default_rate_by_grade`, counting each loan once under its latest grade and status.

    A changed loan is retracted from its old totals and added to its new ones to avoid double counting.
    """
    summary = BatchedTable(
        reports.sparkSession,
        folders.child(folder, "default_rate_by_grade"),
        "grade string, loan_count bigint, default_count bigint, late_count bigint",
    )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        deltas = named(
            loan_count="sign",
            default_count="if(risk_status = 'default', sign, 0)",
            late_count="if(risk_status = 'late', sign, 0)",
        )
        add_to_totals(summary, ["grade"], changes.select("grade", *deltas), batch_id)

    def read_result() -> DataFrame:
        return (
            summary.read_last()
            .filter("loan_count > 0")
            .selectExpr("*", f"{DEFAULT_RATE} AS default_rate")
        )

    changes = build_changelog(
        parse_reports(reports), "loan_hash", *REPORT_ORDER, ["grade", "risk_status"]
    )
    return StreamJob(folder, changes, summary, process_batch, read_result)


def new_default_alerts(reports: DataFrame, book: DataFrame, folder: str) -> StreamJob:
    """Maintain `alerts`: one row per non-defaulted loan in the raw `book` that is now reported in default.

    Each alert references the earliest default report and is not retracted if the loan later cures. The book
    is read only when the job first starts, to seed the state store in the first micro-batch.
    """
    spark = reports.sparkSession
    totals_schema = "book_loans bigint, book_exposure double"
    alerts = KeyedTable(
        spark,
        folders.child(folder, "alerts"),
        f"{_REPORT_SCHEMA}, {totals_schema}",
        "loan_hash",
    )
    watchlist = BatchedTable(
        spark,
        folders.child(folder, "watched_loans"),
        f"loan_hash string, {totals_schema}",
    )

    def build_watchlist() -> DataFrame:
        per_loan = classify(parse_loans(book, f"{LOAN_HASH} AS loan_hash")).groupBy(
            "loan_hash"
        )
        agg_exprs = named(
            book_loans="count(*)",
            book_exposure="coalesce(sum(outstanding_principal), 0)",
            has_default="bool_or(is_default)",
        )
        return per_loan.agg(*agg_exprs).filter("NOT has_default")

    seed = create_seed_stream(watchlist, build_watchlist)
    defaults = (
        parse_reports(reports)
        .filter("is_default")
        .select("loan_hash", F.struct(*REPORT_ORDER).alias("report"))
    )
    states = defaults.unionByName(seed, allowMissingColumns=True).groupBy("loan_hash")
    states = states.agg(
        *named(
            report="min(report)",
            book_loans="max(book_loans)",
            book_exposure="max(book_exposure)",
        )
    )
    updates = states.filter("report IS NOT NULL AND book_loans IS NOT NULL").select(
        "*", "report.*"
    )
    return StreamJob(folder, updates, alerts, alerts.merge, alerts.read)


def new_loan_scores(
    reports: DataFrame, book: DataFrame, model: Regression, folder: str
) -> StreamJob:
    """Maintain `new_loan_scores`: the default probability of each reported loan that is not in the raw `book`.

    Each loan is scored from its earliest report, even if it arrives late. As with alerts, the book is read once.
    """
    spark = reports.sparkSession
    score_schema = "credit_risk_tier string, default_probability double"
    scores = KeyedTable(
        spark,
        folders.child(folder, "new_loan_scores"),
        f"{_REPORT_SCHEMA}, {score_schema}",
        "loan_hash",
    )
    existing_loans = BatchedTable(
        spark, folders.child(folder, "standing_loans"), "loan_hash string"
    )
    seed = create_seed_stream(
        existing_loans, lambda: book.selectExpr(f"{LOAN_HASH} AS loan_hash").distinct()
    )

    loans = classify(parse_loans(reports, f"{LOAN_HASH} AS loan_hash", *REPORT_ORDER))
    features = with_predictors(loans, "loan_hash", *REPORT_ORDER, "credit_risk_tier")
    report = F.struct(
        *REPORT_ORDER, "credit_risk_tier", *named(default_probability=model.prediction)
    )
    combined = features.select("loan_hash", report.alias("report")).unionByName(
        seed, allowMissingColumns=True
    )
    states = combined.groupBy("loan_hash").agg(
        *named(earliest="min(report)", is_new="bool_and(report IS NOT NULL)")
    )
    updates = states.filter("is_new").select("loan_hash", "earliest.*")
    return StreamJob(
        folder, updates, scores, scores.merge, lambda: scores.read().drop("reported_at")
    )
