"""Fact table storage: partition layout and the two incremental load strategies, append and upsert."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.sql import named
from loanbook.operators.incremental import (
    get_high_water_mark,
    filter_after_high_water_mark,
)
from loanbook.plans.loans import deduplicate_reports, parse_loans, with_loan_keys
from loanbook.plans.warehouse.models import fct_loans
from loanbook.sources import folders
from loanbook.sources.batches import BatchedTable, KeyedTable
from loanbook.sources.scratch import temporary_table
from loanbook.sources.tables import replace_table

# The fact schema plus the number of the load that wrote each row.
LOADED_FACT_SCHEMA = f"{fct_loans.schema}, load_no int"

_PARTITION_BY = ("issue_year",)
_SORT_BY = ("issue_date",)


def with_issue_year(facts: DataFrame) -> DataFrame:
    """Add the `issue_year` partition column. It is null for loans without an issue date."""
    return facts.selectExpr("*", "year(issue_date) AS issue_year")


def write_by_year(facts: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path`, partitioned by issue year and sorted by date, and return the written table."""
    return replace_table(with_issue_year(facts), path, _PARTITION_BY, _SORT_BY)


def summarize_year_partitions(facts: DataFrame) -> DataFrame:
    """Return the counts, funded volume, and date and id ranges of each year partition."""
    return facts.groupBy("issue_year").agg(
        *named(
            loan_count="count(*)",
            default_count="count_if(is_default)",
            funded_volume="coalesce(sum(funded_amount), 0)",
            first_issue="min(issue_date)",
            last_issue="max(issue_date)",
            min_loan_id="min(loan_id)",
            max_loan_id="max(loan_id)",
        )
    )


def open_append_only_fact(
    spark: SparkSession, path: str, schema: str = fct_loans.schema
) -> BatchedTable:
    """Open an append-only fact table, to be loaded with `extend_fact`."""
    return BatchedTable(
        spark, path, f"{schema}, issue_year int", _PARTITION_BY, _SORT_BY
    )


def open_upsert_fact(
    spark: SparkSession, path: str, schema: str = fct_loans.schema
) -> KeyedTable:
    """Open a fact table that upserts on `loan_id`, so it also captures restatements and late-arriving loans."""
    return KeyedTable(spark, path, schema, "loan_id")


def extend_fact(table: BatchedTable, facts: DataFrame) -> None:
    """Append the `facts` issued after the table's high-water mark, or all of them on the first load.

    Late-arriving loans and restatements of loaded months are skipped, so a rerun writes nothing.
    """
    if table.batches():
        facts = filter_after_high_water_mark(
            facts,
            "issue_date",
            get_high_water_mark(_read_latest_year_partition(table), "issue_date"),
        )
        if facts.isEmpty():
            return
    table.append(with_issue_year(facts))


def _read_latest_year_partition(table: BatchedTable) -> DataFrame:
    """Read the last batch's latest year partition. Dates increase across batches, so it holds the maximum date."""
    pattern = folders.child(table.folder(table.batches()[-1]), "issue_year=[0-9]*")
    years = [
        int(path.rpartition("=")[2])
        for path in folders.expand_glob(table.spark, pattern)
    ]
    latest_batch_df = table.read_last()
    return (
        latest_batch_df.filter(f"issue_year = {max(years)}")
        if years
        else latest_batch_df
    )


def split_facts_by_load(reports: DataFrame) -> list[DataFrame]:
    """Return one fact DataFrame per load, oldest first. Key collisions are ranked within each load.

    All loads are staged in one pass and partitioned by `load_no`, so applying a load reads only its partition.
    """
    keyed_df = with_loan_keys(deduplicate_reports(reports), within=["load_no"])
    facts = temporary_table(
        fct_loans(parse_loans(keyed_df, "loan_id", "load_no"), "load_no"), ["load_no"]
    )
    load_numbers = sorted(
        row.load_no for row in facts.select("load_no").distinct().collect()
    )
    return [facts.filter(f"load_no = {load_no}") for load_no in load_numbers]
