"""Jobs that maintain running totals over a stream of reports, deduplicated by loan or report."""

from pyspark.sql import DataFrame

from loanbook.functions.calendar import year_month
from loanbook.functions.sql import named
from loanbook.plans.loans import get_staging_exprs
from loanbook.plans.quality.rules import REQUIRED_BY_RULE, ROW_RULES, RULE_COLUMNS
from loanbook.plans.reports.ledger import AVERAGE_RATE
from loanbook.schema import NATURAL_KEY
from loanbook.sources import folders
from loanbook.sources.batches import BatchedTable
from loanbook.streaming.runner import (
    StreamJob,
    add_to_totals,
    filter_first_occurrences,
    with_occurrence_counts,
)

# Maps each quality metric to the rules whose violations it counts.
MONITORED_RULES = {
    "missing_count": tuple(REQUIRED_BY_RULE),
    "unknown_status_count": ("unknown_status",),
    "overfunded_count": ("overfunded",),
    "bad_rate_count": ("rate_out_of_range",),
    "failed_count": tuple(ROW_RULES),
}


def issuance_trend(reports: DataFrame, folder: str) -> StreamJob:
    """Maintain `issuance_trend`: loan count, funded volume and average rate by issue month."""
    trend = BatchedTable(
        reports.sparkSession,
        folders.child(folder, "issuance_trend"),
        "year_month string, loan_count bigint, funded_volume double, rate_sum double, rated_count bigint",
    )

    def process_batch(loans: DataFrame, batch_id: int) -> None:
        staged = filter_first_occurrences(loans).selectExpr(
            *get_staging_exprs("issue_date", "funded_amount", "interest_rate")
        )
        deltas = named(
            year_month=year_month("issue_date"),
            loan_count="1L",
            funded_volume="funded_amount",
            rate_sum="interest_rate",
            rated_count="bigint(interest_rate IS NOT NULL)",
        )
        add_to_totals(
            trend,
            ["year_month"],
            staged.filter("issue_date IS NOT NULL").select(*deltas),
            batch_id,
        )

    def read_result() -> DataFrame:
        monthly_totals = trend.read_last()
        return monthly_totals.selectExpr(
            "year_month",
            "loan_count",
            "funded_volume",
            f"{AVERAGE_RATE} AS average_rate",
        )

    return StreamJob(
        folder,
        with_occurrence_counts(reports.select(*NATURAL_KEY)),
        trend,
        process_batch,
        read_result,
    )


def quality_monitor(reports: DataFrame, folder: str) -> StreamJob:
    """Maintain `daily_quality`: report and rule violation counts by report date."""
    counts_schema = ", ".join(
        f"{name} bigint" for name in ("report_count", *MONITORED_RULES)
    )
    daily_quality = BatchedTable(
        reports.sparkSession,
        folders.child(folder, "daily_quality"),
        f"report_day date, {counts_schema}",
    )
    violation_exprs = {
        name: f"if({' OR '.join(ROW_RULES[rule] for rule in rules)}, 1, 0)"
        for name, rules in MONITORED_RULES.items()
    }
    flagged = reports.selectExpr(
        "report_id", "reported_at", *get_staging_exprs(*RULE_COLUMNS)
    ).select(
        "report_id", *named(report_day="CAST(reported_at AS DATE)", **violation_exprs)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = filter_first_occurrences(batch_df).selectExpr(
            "* EXCEPT (report_id)", "1 AS report_count"
        )
        add_to_totals(daily_quality, ["report_day"], deltas, batch_id)

    return StreamJob(
        folder,
        with_occurrence_counts(flagged),
        daily_quality,
        process_batch,
        daily_quality.read_last,
    )
