"""Data quality checks on the loan extract and the legacy marts in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.risk import KNOWN_STATUS_LABELS
from loanbook.operators import joins
from loanbook.operators.checks import (
    AcceptedValues,
    Relationship,
    Unique,
    find_orphan_rows,
    find_duplicate_keys,
)
from loanbook.plans.loans import filter_loans_with_keys, read_extract, read_loans
from loanbook.plans.quality import repair, rules
from loanbook.plans.quality.declared import run_rules
from loanbook.running import run_concurrently
from loanbook.sources.scratch import create_scratch_dir
from loanbook.sources.tables import scan_table

LEGACY_FACT = "legacy_facts"
# Maps each legacy dimension to its primary key and the attribute selected in the star join.
LEGACY_DIMENSIONS = {
    "legacy_borrowers": ("borrower_id", "addr_state"),
    "legacy_credit_profiles": ("credit_profile_id", "grade"),
    "legacy_products": ("product_id", "purpose"),
}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with a null required column after staging, along with the raw value."""
    return rules.find_missing_values(read_extract(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrecognized loan status labels and their counts."""
    check = AcceptedValues("known_status", "loans", "loan_status", KNOWN_STATUS_LABELS)
    return check.violations({"loans": read_extract(spark, data_dir)})


def check_funded_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose funded amount exceeds the requested amount."""
    raw = read_extract(spark, data_dir)
    return filter_loans_with_keys(
        raw, rules.ROW_RULES["overfunded"], "loan_amount", "funded_amount"
    )


def check_rate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose interest rate is outside the range of 0 to 40 percent."""
    return filter_loans_with_keys(
        read_extract(spark, data_dir),
        rules.ROW_RULES["rate_out_of_range"],
        "interest_rate",
    )


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose total payment differs from the sum of principal, interest, late fees and recoveries."""
    return rules.find_payment_mismatches(
        read_loans(spark, data_dir, "total_payment", *rules.PAYMENT_COMPONENTS)
    )


def quarantine_bad_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the extract into clean and quarantine tables, and return the quarantined loans with failure reasons."""
    _, quarantined = rules.quarantine(
        read_extract(spark, data_dir), create_scratch_dir(spark, "quarantine")
    )
    return quarantined.select("row_no", "reasons")


def run_declared_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each rule in the `quality_rules` table against the extract and return the results."""
    return run_rules(
        scan_table(spark, data_dir, "quality_rules"), read_extract(spark, data_dir)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary key values in the legacy marts."""
    marts = _read_legacy_marts(spark, data_dir)
    primary_keys = {
        LEGACY_FACT: "loan_id",
        **{table: key for table, (key, _) in LEGACY_DIMENSIONS.items()},
    }
    duplicates = find_duplicate_keys(
        marts, [Unique(table, table, key) for table, key in primary_keys.items()]
    )
    return duplicates.withColumnRenamed("check_name", "table_name")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy fact rows whose foreign keys have no matching dimension row."""
    checks = [
        Relationship(key, LEGACY_FACT, key, table, key)
        for table, (key, _) in LEGACY_DIMENSIONS.items()
    ]
    orphans = find_orphan_rows(_read_legacy_marts(spark, data_dir), checks, "loan_id")
    return orphans.withColumnRenamed("check_name", "column_name")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the legacy fact table to borrower, credit and product attributes. Duplicate keys cause fan-out."""
    marts = _read_legacy_marts(spark, data_dir)
    dimensions = [
        marts[table].select("loan_id", *columns)
        for table, columns in LEGACY_DIMENSIONS.items()
    ]
    return joins.star_join(
        marts[LEGACY_FACT].select("loan_id", "loan_amount"), dimensions, "loan_id"
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy join keys that would cause fan-out in the star join, with their row counts."""
    count_columns = ("fact_rows", "borrower_rows", "profile_rows", "product_rows")
    marts = dict(
        zip(count_columns, _read_legacy_marts(spark, data_dir).values(), strict=True)
    )
    return joins.compute_join_sizes(marts, "loan_id").filter("joined_rows > fact_rows")


def repair_legacy_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy marts to a one-to-one star schema and return the fact rows joined to their dimensions."""
    marts = _read_legacy_marts(spark, data_dir)
    dimensions = {
        table.removeprefix("legacy_"): marts[table] for table in LEGACY_DIMENSIONS
    }
    repaired = repair.repair_star(
        marts[LEGACY_FACT], dimensions, create_scratch_dir(spark, "repaired")
    )
    loans = repaired[repair.FACT]
    count_columns = ("borrower_rows", "profile_rows", "product_rows")
    for name, count_column in zip(dimensions, count_columns, strict=True):
        loans = loans.join(
            repaired[name].withColumnRenamed("legacy_rows", count_column),
            "loan_id",
            "left",
        )
    attributes = ("addr_state", "annual_income", "grade", "term_months", "purpose")
    return loans.select(
        "loan_id",
        "legacy_loan_id",
        "issue_date",
        "loan_amount",
        *count_columns,
        *attributes
    )


def _read_legacy_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    table_names = (LEGACY_FACT, *LEGACY_DIMENSIONS)
    return run_concurrently(
        spark,
        {name: partial(scan_table, spark, data_dir, name) for name in table_names},
    )
