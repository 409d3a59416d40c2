"""Open loan exposure by ZIP code and by borrower."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.hashing import surrogate_key
from loanbook.functions.sql import named
from loanbook.operators.components import connected_components, build_shared_key_edges
from loanbook.operators.joins import join_lookup, join_null_safe
from loanbook.operators.ordered import with_running_totals, top_k_per_group
from loanbook.plans.loans import IS_OPEN, classify, parse_loans
from loanbook.schema import RAW_COLUMNS
from loanbook.sources.scratch import checkpoint, temporary_table

WATCH_LIST_SIZE = 5

# Two loans likely share a borrower if they match on the blocking key and at least two of the match columns.
LINK_BLOCKING_KEY = "earliest_cr_line"
LINK_MATCH_COLUMNS = ("zip_code", "emp_title", "annual_inc")


def compute_concentration(loans: DataFrame, area_column: str = "zip_code") -> DataFrame:
    """Rank areas by open exposure, with their individual and cumulative shares of the portfolio."""
    open_loans = loans.filter(IS_OPEN).groupBy(area_column)
    area_totals = open_loans.agg(
        *named(open_loans="count(*)", exposure="round(sum(outstanding_principal), 2)")
    )
    ranked = with_running_totals(
        checkpoint(area_totals),
        [],
        [F.desc("exposure"), area_column],
        {"areas": "1", "exposure": "exposure"},
    )
    return ranked.selectExpr(
        area_column,
        "open_loans",
        "exposure",
        "int(running_areas) AS exposure_rank",
        "try_divide(exposure, total_exposure) AS exposure_share",
        "try_divide(running_exposure, total_exposure) AS cumulative_share",
    )


def build_watch_list(loans: DataFrame, top_k: int = WATCH_LIST_SIZE) -> DataFrame:
    """Return the `top_k` largest open loans per ZIP code, each with its share of that ZIP code's total exposure."""
    open_loans = loans.filter(IS_OPEN).select(
        "zip_code", "row_no", "risk_status", "outstanding_principal"
    )
    top_loans = top_k_per_group(
        open_loans,
        ["zip_code"],
        [F.desc("outstanding_principal"), "row_no"],
        top_k,
        "zip_rank",
    )
    zip_totals = open_loans.groupBy("zip_code").agg(
        *named(exposure="sum(outstanding_principal)")
    )
    return join_null_safe(top_loans, zip_totals, ["zip_code"]).selectExpr(
        "zip_code",
        "zip_rank",
        "row_no",
        "risk_status",
        "outstanding_principal",
        "outstanding_principal / exposure AS zip_share",
    )


def link_borrowers(raw: DataFrame) -> DataFrame:
    """Group raw loans by likely borrower using connected components, since member IDs are redacted.

    Returns each `row_no` with its `borrower_no` (the lowest `row_no` in its component) and the component size.
    """
    normalized_exprs = {
        name: f"nullif(lower(trim({name})), '')"
        for name in (LINK_BLOCKING_KEY, *LINK_MATCH_COLUMNS)
    }
    match_keys = [
        (LINK_BLOCKING_KEY, *column_pair)
        for column_pair in combinations(LINK_MATCH_COLUMNS, 2)
    ]
    edges = build_shared_key_edges(
        raw.select("row_no", *named(**normalized_exprs)), "row_no", match_keys
    )
    components = temporary_table(connected_components(edges)).withColumnRenamed(
        "node", "row_no"
    )
    borrowers = components.groupBy("component").agg(
        *named(lowest="min(row_no)", size="count(*)")
    )
    linked = raw.select("row_no").join(
        join_lookup(components, borrowers, ["component"], "inner"), "row_no", "left"
    )
    return linked.select(
        "row_no",
        *named(
            borrower_no="coalesce(lowest, row_no)", borrower_loans="coalesce(size, 1)"
        ),
    )


def summarize_repeat_borrowers(raw: DataFrame, links: DataFrame) -> DataFrame:
    """Summarize open exposure and past defaults for borrowers that `link_borrowers` matched to multiple loans.

    This reveals exposure to borrowers who previously defaulted, which is not visible at the loan level.
    `distinct_loans` counts exact duplicates once, so a value of 1 may indicate just a duplicated row.
    """
    content_hash = f"{surrogate_key(*RAW_COLUMNS)} AS content"
    loans = classify(
        parse_loans(
            raw, "row_no", content_hash, only=("loan_status", "outstanding_principal")
        )
    )
    linked = loans.join(links.filter("borrower_loans > 1"), "row_no")
    return linked.groupBy("borrower_no").agg(
        *named(
            loan_count="count(*)",
            distinct_loans="count(DISTINCT content)",
            default_count="count_if(is_default)",
            open_loans=f"count_if({IS_OPEN})",
            exposure=f"coalesce(sum(outstanding_principal) FILTER (WHERE {IS_OPEN}), 0)",
        )
    )
