"""Helpers for writing Spark SQL expressions safely."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dollar sign is escaped so that Spark does not expand ${...} inside a value.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date | None) -> str:
    """Render a Python value as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
        case float():
            return f"double('{value}')"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for a {type(value).__name__}")


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an `IN` predicate on `expression`, or `false` if `values` is empty."""
    in_list = ", ".join(literal(value) for value in values)
    return f"({expression} IN ({in_list}))" if in_list else "false"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a `CASE WHEN` expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def named_struct(**fields: str) -> str:
    """Build a struct from the given field names and expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def explode_structs(structs: Iterable[str]) -> str:
    """Build a generator expression that emits one row per struct."""
    return f"inline(array({', '.join(structs)}))"


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg`, e.g. `named(loan_count="count(*)")`."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
