"""Row-level validation rules for staged loans, and quarantine handling for loans that fail them."""

from functools import partial

from pyspark.sql import DataFrame

from loanbook.functions.risk import KNOWN_STATUS_LABELS, MAX_RATE, MIN_RATE
from loanbook.functions.sql import literal, is_in, named_struct, explode_structs
from loanbook.operators.checks import is_greater, is_missing, is_outside
from loanbook.plans.loans import STAGING_EXPRS, get_staging_exprs, parse_loans
from loanbook.running import run_concurrently
from loanbook.schema import LOAN_COLUMNS
from loanbook.sources import folders
from loanbook.sources.tables import replace_table

# Required staged columns, keyed by the rule that fails when the value is missing.
REQUIRED_BY_RULE = {
    "missing_status": "loan_status",
    "missing_amount": "loan_amount",
    "missing_rate": "interest_rate",
}
REQUIRED_COLUMNS = tuple(REQUIRED_BY_RULE.values())

# Failure predicate for each rule, evaluated on staged loans. A null result counts as passing.
ROW_RULES = {
    **{rule: is_missing(column) for rule, column in REQUIRED_BY_RULE.items()},
    "unknown_status": f"(NOT {is_in('loan_status', KNOWN_STATUS_LABELS)})",
    "overfunded": is_greater("funded_amount", "loan_amount"),
    "rate_out_of_range": is_outside("interest_rate", MIN_RATE, MAX_RATE),
}
RULE_COLUMNS = (*REQUIRED_COLUMNS, "funded_amount")

# Comma-separated names of the rules that a loan fails. Empty for a valid loan.
FAILURE_REASONS_EXPR = f"concat_ws(',', {', '.join(f'if({predicate}, {literal(rule)}, NULL)' for rule, predicate in ROW_RULES.items())})"

PAYMENT_COMPONENTS = (
    "total_received_principal",
    "total_received_interest",
    "total_received_late_fee",
    "recoveries",
)
PAYMENT_TOLERANCE = 0.005


def find_missing_values(raw: DataFrame) -> DataFrame:
    """Return one row per loan and required column that is null after staging, along with the raw value."""
    column_checks = (
        named_struct(
            column_name=literal(column.staged),
            raw_value=column.raw,
            missing=is_missing(STAGING_EXPRS[column.staged]),
        )
        for column in LOAN_COLUMNS
        if column.staged in REQUIRED_COLUMNS
    )
    return (
        raw.selectExpr("row_no", explode_structs(column_checks))
        .filter("missing")
        .drop("missing")
    )


def find_payment_mismatches(loans: DataFrame) -> DataFrame:
    """Return loans whose total payment differs from the sum of its components by more than half a cent."""
    totals = loans.selectExpr(
        "row_no", "total_payment", f"{' + '.join(PAYMENT_COMPONENTS)} AS component_sum"
    )
    differences = totals.selectExpr("*", "total_payment - component_sum AS difference")
    return differences.filter(f"abs(difference) > {literal(PAYMENT_TOLERANCE)}")


def split_by_rules(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split loans into parsed valid rows and raw invalid rows with their failure `reasons`."""
    staged = raw.selectExpr("struct(*) AS raw", *get_staging_exprs(*RULE_COLUMNS))
    flagged = staged.selectExpr("raw.*", f"{FAILURE_REASONS_EXPR} AS reasons")
    id_columns = [name for name in ("row_no", "report_id") if name in raw.columns]
    return parse_loans(flagged.filter("reasons = ''"), *id_columns), flagged.filter(
        "reasons != ''"
    )


def quarantine(raw: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite `clean_loans` and `quarantined_loans` in `output_dir` and return both written tables."""
    tables = zip(("clean_loans", "quarantined_loans"), split_by_rules(raw), strict=True)
    write_tasks = {
        name: partial(replace_table, df, folders.child(output_dir, name))
        for name, df in tables
    }
    clean, quarantined = run_concurrently(raw.sparkSession, write_tasks).values()
    return clean, quarantined
