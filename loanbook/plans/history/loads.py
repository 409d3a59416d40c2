"""Load audits: what changed in each load, and how an incremental fact table handles its reports.

The unpartitioned windows across loads run on aggregates (a few rows per load), never on loan-level rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.hashing import LOAN_HASH
from loanbook.functions.sql import case_when, named, is_in
from loanbook.operators.incremental import get_latest_per_key
from loanbook.operators.sketches import (
    theta_union_expr,
    theta_estimate_expr,
    theta_sketch_expr,
)
from loanbook.plans.history.states import REPORT_ORDER
from loanbook.plans.loans import get_staging_exprs
from loanbook.schema import RAW_COLUMNS
from loanbook.sources.batches import BatchedTable

_PRIOR_LOADS_WINDOW = (
    "OVER (ORDER BY bigint(load_no) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_SENTINEL_LOAD_NO = -(2**32)


def summarize_load_changes(reports_df: DataFrame) -> DataFrame:
    """Count the loans added, removed, changed and unchanged in each load relative to the previous load."""
    # Compare a hash of the columns, so that only a few bytes per report are shuffled.
    content_hash_expr = (
        f"unhex(sha2(to_json(array({', '.join(RAW_COLUMNS)})), 256)) AS content"
    )
    versions_df = reports_df.selectExpr(
        f"{LOAN_HASH} AS loan_hash",
        "load_no",
        *REPORT_ORDER,
        "loan_status",
        content_hash_expr,
    )
    loan_window = "OVER (PARTITION BY loan_hash ORDER BY load_no)"
    changes_df = get_latest_per_key(
        versions_df, ["loan_hash", "load_no"], REPORT_ORDER
    ).select(
        "load_no",
        *named(
            last_seen_in=f"lag(load_no) {loan_window}",
            changed=f"content != lag(content) {loan_window}",
            status_changed=f"loan_status IS DISTINCT FROM lag(loan_status) {loan_window}",
        ),
    )
    counts_df = changes_df.groupBy(*changes_df.columns).count()
    counts_df = counts_df.selectExpr(
        "*",
        f"coalesce(last_seen_in = max(load_no) {_PRIOR_LOADS_WINDOW}, false) AS carried",
    )

    def loan_count_expr(condition: str) -> str:
        return f"sum(if({condition}, count, 0))"

    return counts_df.groupBy("load_no").agg(
        *named(
            added_count=loan_count_expr("NOT carried"),
            gone_count=f"lag(sum(count), 1, 0) OVER (ORDER BY load_no) - {loan_count_expr('carried')}",
            changed_count=loan_count_expr("carried AND changed"),
            unchanged_count=loan_count_expr("carried AND NOT changed"),
            status_changed_count=loan_count_expr("carried AND status_changed"),
        )
    )


def audit_skipped_reports(extract_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Count each load's reports by outcome in a fact table that uses the issue month as its high-water mark.

    A report is undated, accepted, a restatement of a known loan, or missed: a new, late-arriving loan
    that is skipped because its issue month is not past the high-water mark.
    """
    loan_hash_expr, (issue_date_expr,) = (
        f"unhex({LOAN_HASH}) AS loan_hash",
        get_staging_exprs("issue_date"),
    )
    deduplicated_df = reports_df.selectExpr(
        "report_id", "load_no", loan_hash_expr, issue_date_expr
    ).distinct()
    loan_counts_df = deduplicated_df.groupBy(
        "loan_hash", "load_no", "issue_date"
    ).count()
    occurrences_df = extract_df.selectExpr(
        loan_hash_expr, f"{_SENTINEL_LOAD_NO} AS load_no"
    ).union(reports_df.selectExpr(loan_hash_expr, "load_no"))
    first_seen_df = occurrences_df.groupBy("loan_hash").agg(
        *named(first_load="min(load_no)")
    )
    monthly_counts_df = (
        loan_counts_df.join(first_seen_df, "loan_hash")
        .groupBy("load_no", "issue_date", *named(known="first_load < load_no"))
        .agg(*named(reports="sum(count)"))
    )

    initial_watermark = (
        extract_df.selectExpr(issue_date_expr).selectExpr("max(issue_date)").scalar()
    )
    with_watermark_df = monthly_counts_df.withColumn(
        "latest_stored",
        F.greatest(initial_watermark, F.expr(f"max(issue_date) {_PRIOR_LOADS_WINDOW}")),
    )
    outcome_conditions = {
        "undated": "issue_date IS NULL",
        "accepted": "latest_stored IS NULL OR issue_date > latest_stored",
        "restated": "known",
        "missed": "true",
    }
    outcome_expr = case_when(
        (condition, f"'{name}'") for name, condition in outcome_conditions.items()
    )
    count_exprs = {
        f"{name}_count": f"sum(if({outcome_expr} = '{name}', reports, 0))"
        for name in outcome_conditions
    }
    return with_watermark_df.groupBy("load_no", "latest_stored").agg(
        *named(report_count="sum(reports)", **count_exprs)
    )


def estimate_distinct_loans(
    extract_df: DataFrame, reports_df: DataFrame, sketch_dir: str
) -> DataFrame:
    """Estimate the distinct loans in each load, and cumulatively across the extract and all loads up to it.

    `sketch_dir` stores a sketch of the extract and of each load. Later runs only process loads with no
    stored sketch, so a load must be complete when it is first processed.
    """
    sketch_table = BatchedTable(
        extract_df.sparkSession,
        sketch_dir,
        "load_no int, row_count bigint, loans binary",
    )
    processed_loads = {
        row.load_no for row in sketch_table.read().select("load_no").collect()
    }
    new_reports_df = reports_df.filter(
        f"NOT {is_in('load_no', processed_loads - {None})}"
    )
    loans_df = new_reports_df.selectExpr("load_no", f"{LOAN_HASH} AS loan_hash")
    if not processed_loads:
        loans_df = loans_df.union(extract_df.selectExpr("NULL", LOAN_HASH))
    sketch_table.append(
        loans_df.groupBy("load_no").agg(
            *named(row_count="count(*)", loans=theta_sketch_expr("loan_hash"))
        )
    )

    cumulative_sketch_expr = (
        f"{theta_union_expr('loans')} OVER (ORDER BY load_no NULLS FIRST)"
    )
    estimate_exprs = named(
        loans_in_load=theta_estimate_expr("loans"),
        loans_to_date=theta_estimate_expr(cumulative_sketch_expr),
    )
    return (
        sketch_table.read()
        .select("load_no", "row_count", *estimate_exprs)
        .filter("load_no IS NOT NULL")
    )
