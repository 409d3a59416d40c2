"""Declarative data quality checks that analysts define in a rules table instead of in code."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row

from loanbook.functions.parsing import percent
from loanbook.functions.sql import quoted
from loanbook.operators import checks
from loanbook.sources.scratch import checkpoint
from loanbook.sources.tables import create_small_df

# Number of rules evaluated per table scan.
RULES_PER_PASS = 100

_TABLE = "checked"


def run_rules(rules: DataFrame, table: DataFrame) -> DataFrame:
    """Apply each rule to `table` and report its `failures` and `status`.

    A rule has a `rule_id`, a `rule_kind` and a `checked_column`. Supported kinds are `not_null`, `unique`,
    `accepted_values` (with `accepted`), `range` (with `min_value` and `max_value`) and `not_greater`
    (with `other_column`). A rule with an unsupported kind or a missing column gets the status `error`,
    and the remaining rules still run.
    """
    valid_checks = filter(
        None, (_rule_to_check(rule, table.columns) for rule in rules.toLocalIterator())
    )
    results = [
        create_small_df(
            rules.sparkSession, [], "rule_id bigint, failures bigint, status string"
        )
    ]
    for batch in batched(valid_checks, RULES_PER_PASS):
        report = checks.build_quality_report({_TABLE: table}, batch)
        results.append(
            checkpoint(report.selectExpr("bigint(check_name)", "failures", "status"))
        )
    return rules.join(reduce(DataFrame.union, results), "rule_id", "left").selectExpr(
        "rule_id",
        "rule_kind",
        "checked_column",
        "failures",
        "coalesce(status, 'error') AS status",
    )


def _rule_to_check(rule: Row, columns: list[str]) -> checks.Check | None:
    name = str(rule.rule_id)
    column = rule.checked_column
    if column not in columns:
        return None
    match rule.rule_kind:
        case "not_null":
            return checks.RowCheck(name, _TABLE, checks.is_missing(quoted(column)))
        case "unique":
            return checks.Unique(name, _TABLE, column)
        case "accepted_values":
            accepted_values = [
                value for value in rule.accepted or () if value is not None
            ]
            return checks.AcceptedValues(name, _TABLE, column, accepted_values)
        case "range":
            return checks.RowCheck(
                name,
                _TABLE,
                checks.is_outside(
                    _parse_number_expr(column), rule.min_value, rule.max_value
                ),
            )
        case "not_greater" if rule.other_column in columns:
            return checks.RowCheck(
                name,
                _TABLE,
                checks.is_greater(
                    _parse_number_expr(column), _parse_number_expr(rule.other_column)
                ),
            )
    return None


def _parse_number_expr(column: str) -> str:
    return percent(f"CAST({quoted(column)} AS STRING)")
