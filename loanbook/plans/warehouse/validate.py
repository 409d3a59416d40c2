"""Standard data quality checks for a built warehouse."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.risk import KNOWN_STATUS_LABELS
from loanbook.functions.sql import literal, named_struct, explode_structs
from loanbook.operators.checks import (
    AcceptedValues,
    Check,
    Relationship,
    RowCheck,
    Unique,
    is_missing,
    find_orphan_rows,
    build_quality_report,
    find_candidate_violations,
)
from loanbook.operators.skew import get_sample_fraction
from loanbook.plans.quality.rules import REQUIRED_COLUMNS, ROW_RULES
from loanbook.plans.warehouse.models import DIMENSION_KEYS
from loanbook.plans.warehouse.store import FACT_TABLE, STAGED_TABLE, Warehouse
from loanbook.running import run_concurrently
from loanbook.sources.tables import replace_table, create_small_df

REPORT_TABLE = "check_report"
VIOLATIONS_TABLE = "check_violations"
VIOLATIONS_SCHEMA = (
    "check_name string, loan_id string, failed_value string, n_records bigint,"
    " loan_amount double, funded_amount double, interest_rate double"
)

_NOT_NULL_COLUMNS = {
    "stg_loans": ("loan_id", *REQUIRED_COLUMNS),
    "fct_loans": ("loan_id", *DIMENSION_KEYS.values(), "loan_amount"),
}
WAREHOUSE_CHECKS: tuple[Check, ...] = (
    *(
        Unique(f"unique_{model}_loan_id", model, "loan_id")
        for model in _NOT_NULL_COLUMNS
    ),
    *(
        RowCheck(f"not_null_{model}_{column}", model, is_missing(column))
        for model, columns in _NOT_NULL_COLUMNS.items()
        for column in columns
    ),
    AcceptedValues(
        "accepted_values_stg_loans_loan_status",
        "stg_loans",
        "loan_status",
        KNOWN_STATUS_LABELS,
    ),
    *(
        Relationship(f"relationships_fct_loans_{key}", "fct_loans", key, dimension, key)
        for dimension, key in DIMENSION_KEYS.items()
    ),
    RowCheck(
        "assert_funded_not_exceeds_loan_amount", "stg_loans", ROW_RULES["overfunded"]
    ),
    RowCheck(
        "assert_interest_rate_in_valid_range",
        "stg_loans",
        ROW_RULES["rate_out_of_range"],
    ),
)
# Detail columns, mapped to the check whose failures they explain.
_CHECK_BY_DETAIL_COLUMN = {
    "loan_amount": "assert_funded_not_exceeds_loan_amount",
    "funded_amount": "assert_funded_not_exceeds_loan_amount",
    "interest_rate": "assert_interest_rate_in_valid_range",
}


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the result of every standard check on the stored tables."""
    return build_quality_report(_read_tables_to_check(warehouse), WAREHOUSE_CHECKS)


def validate(warehouse: Warehouse, report_path: str | None = None) -> DataFrame:
    """Run the checks, then write and return the report. The checked tables are not modified."""
    return replace_table(
        check_warehouse(warehouse), report_path or warehouse.path(REPORT_TABLE)
    )


def list_violations(warehouse: Warehouse, path: str | None = None) -> DataFrame:
    """Write and return one row per violation that `validate` counts. The checked tables are not modified.

    Each duplicate or unaccepted value yields one row, with its count in `n_records`. Other violations are row-level.
    """
    tables = _read_tables_to_check(warehouse)
    candidates = run_concurrently(
        warehouse.spark,
        {
            model: partial(_prefilter_rows, tables[model], model)
            for model in _NOT_NULL_COLUMNS
        },
    )
    relationships = [
        check for check in WAREHOUSE_CHECKS if isinstance(check, Relationship)
    ]
    orphans_df = find_orphan_rows(
        tables,
        relationships,
        "loan_id",
        max_rows=_estimate_max_rows_per_key(candidates["fct_loans"]),
    )
    orphans_df = orphans_df.withColumnRenamed("from_field", "failed_value")
    row_violation_dfs = [
        orphans_df,
        *(_find_failing_rows(candidates[model], model) for model in _NOT_NULL_COLUMNS),
    ]
    violation_dfs = [df.selectExpr("*", "1L AS n_records") for df in row_violation_dfs]
    for check in WAREHOUSE_CHECKS:
        if isinstance(check, Unique | AcceptedValues):
            failed_values_df = check.violations(candidates).toDF(
                "failed_value", "n_records"
            )
            violation_dfs.append(
                failed_values_df.selectExpr("*", f"{literal(check.name)} AS check_name")
            )
    empty_df = create_small_df(warehouse.spark, [], VIOLATIONS_SCHEMA)
    violations = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        violation_dfs,
        empty_df,
    )
    return replace_table(violations, path or warehouse.path(VIOLATIONS_TABLE))


def _read_tables_to_check(warehouse: Warehouse) -> dict[str, DataFrame]:
    table_by_model = {
        "stg_loans": STAGED_TABLE,
        "fct_loans": FACT_TABLE,
        **{name: name for name in DIMENSION_KEYS},
    }
    return run_concurrently(
        warehouse.spark,
        {
            model: partial(warehouse.read, table)
            for model, table in table_by_model.items()
        },
    )


def _prefilter_rows(table: DataFrame, model: str) -> DataFrame:
    """Return the rows that may fail a single-table check, plus `_sampled` rows for detecting join key skew."""
    conditions = []
    for check in (check for check in WAREHOUSE_CHECKS if check.table == model):
        match check:
            case RowCheck():
                conditions.append(check.failing)
            case AcceptedValues():
                conditions.append(f"({check.rejected})")
            case Relationship():
                conditions.append("_sampled")
    columns = dict.fromkeys([*_NOT_NULL_COLUMNS[model], *_CHECK_BY_DETAIL_COLUMN])
    projected_df = table.selectExpr(
        *columns, f"rand(0) < {get_sample_fraction(table.sparkSession)} AS _sampled"
    )
    return find_candidate_violations(projected_df, "loan_id", " OR ".join(conditions))


def _estimate_max_rows_per_key(prefiltered_facts: DataFrame) -> int:
    """Estimate the fact row count of the most frequent dimension key from the sampled rows."""
    key_expr = (
        f"explode(array_distinct(array({', '.join(DIMENSION_KEYS.values())}))) AS key"
    )
    counts = (
        prefiltered_facts.filter("_sampled")
        .selectExpr(key_expr)
        .dropna()
        .groupBy("key")
        .count()
    )
    most_common = counts.orderBy(F.desc("count")).first()
    return (
        round(
            most_common["count"] / get_sample_fraction(prefiltered_facts.sparkSession)
        )
        if most_common
        else 0
    )


def _find_failing_rows(table: DataFrame, model: str) -> DataFrame:
    """Evaluate all row-level checks for a model in a single scan and return the violations."""
    checks = [
        check
        for check in WAREHOUSE_CHECKS
        if isinstance(check, RowCheck) and check.table == model
    ]
    result_structs = (
        named_struct(
            check_name=f"if({check.failing}, {literal(check.name)}, NULL)",
            **{
                column: column if name == check.name else "double(NULL)"
                for column, name in _CHECK_BY_DETAIL_COLUMN.items()
            },
        )
        for check in checks
    )
    failing_df = table.filter(" OR ".join(check.failing for check in checks))
    return failing_df.selectExpr("loan_id", explode_structs(result_structs)).filter(
        "check_name IS NOT NULL"
    )
