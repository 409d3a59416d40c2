"""Exploratory analysis of a loan file, including the sampling bias of its first rows.

A file sorted newest first has almost no defaults in its first rows. Comparing the status distributions
of the head, the matured loans and their sample exposes this bias before modelling.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame

from loanbook.functions.calendar import subtract_years
from loanbook.functions.sql import literal, named
from loanbook.operators import profiling
from loanbook.operators.sampling import sample_exact, take_smallest_rows
from loanbook.plans.ingest.load import SAMPLE_SIZE, SEED, with_issue_date
from loanbook.plans.loans import MATURITY_YEARS, get_staging_exprs
from loanbook.plans.profiling.audits import rate_histogram, summarize_interest_rates
from loanbook.running import run_concurrently
from loanbook.sources import folders
from loanbook.sources.scratch import temporary_table
from loanbook.sources.tables import replace_table

logger = logging.getLogger(__name__)

HEAD_ROWS = 100_000


def explore(
    raw: DataFrame,
    output_dir: str,
    head_rows: int = HEAD_ROWS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> dict[str, DataFrame]:
    """Profile a raw table that has a `row_no`, write the result tables to `output_dir` and return them by name."""
    head = take_smallest_rows(raw, head_rows, "row_no")
    if head is not raw:
        head = temporary_table(head)
    rates = head.selectExpr(*get_staging_exprs("grade", "interest_rate"))
    loans = with_issue_date(raw)

    def write_result(name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, folders.child(output_dir, name))

    date_columns = named(
        latest_issue="max(issue_date)",
        cutoff=subtract_years("max(issue_date)", MATURITY_YEARS),
    )
    maturity = write_result("maturity", loans.select(*date_columns))
    latest_month, cutoff = maturity.first()
    logger.info(
        "The latest issue month is %s, so loans up to %s are matured",
        latest_month,
        cutoff,
    )

    def compute_status_mix() -> DataFrame:
        matured = loans.filter(f"issue_date <= {literal(cutoff)}").select(
            "row_no", "loan_status"
        )
        sample = sample_exact(matured, sample_size, seed, ["row_no"])
        return _compute_status_distribution(
            {"head": head, "matured": matured, "sample": sample}
        )

    analyses = {
        "status_mix": compute_status_mix,
        "head_shape": lambda: profiling.table_shape(head),
        "head_nulls": lambda: profiling.null_profile(head),
        "head_employment_lengths": lambda: profiling.distinct_values(
            head, "emp_length"
        ),
        "head_rate_histogram": lambda: rate_histogram(rates),
        "head_rates_by_grade": lambda: summarize_interest_rates(rates),
    }

    def run_analysis(name: str) -> DataFrame:
        return write_result(name, analyses[name]())

    return {
        "maturity": maturity,
        **run_concurrently(
            raw.sparkSession, {name: partial(run_analysis, name) for name in analyses}
        ),
    }


def _compute_status_distribution(populations: dict[str, DataFrame]) -> DataFrame:
    labelled = (
        df.selectExpr(f"{literal(name)} AS population", "loan_status")
        for name, df in populations.items()
    )
    counts = (
        reduce(DataFrame.union, labelled)
        .groupBy("population", "loan_status")
        .agg(*named(loan_count="count(*)"))
    )
    return profiling.rank_by_count(
        counts, ["population"], "loan_status", "loan_count"
    ).selectExpr(
        "population",
        "loan_status",
        "loan_count",
        "share",
        "int(count_rank) AS count_rank",
    )
