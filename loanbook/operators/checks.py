"""Data-quality checks. Each check can list its violations; `build_quality_report` counts them for many checks at once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from loanbook.functions.sql import (
    literal,
    named,
    is_in,
    quoted,
    named_struct,
    explode_structs,
)
from loanbook.operators.joins import join_lookup, join_null_safe, count_rows_by_key
from loanbook.sources.scratch import checkpoint, temporary_table

Tables = Mapping[str, DataFrame]

_PATTERN_BITS = 63


@dataclass(frozen=True)
class RowCheck:
    """Reports one failure per row where the SQL condition `failing` is true. A null result passes."""

    name: str
    table: str
    failing: str

    def violations(self, tables: Tables) -> DataFrame:
        """Return the failing rows."""
        return tables[self.table].filter(self.failing)


@dataclass(frozen=True)
class Unique:
    """Reports one failure per non-null value that occurs in more than one row."""

    name: str
    table: str
    column: str

    def violations(self, tables: Tables) -> DataFrame:
        """Return each duplicate value as `unique_field`, with its row count `n_records`."""
        return find_duplicate_keys(tables, [self]).drop("check_name")


@dataclass(frozen=True)
class AcceptedValues:
    """Reports one failure per distinct non-null value that is not in `accepted`."""

    name: str
    table: str
    column: str
    accepted: Sequence[str]

    @property
    def rejected(self) -> str:
        """The SQL condition matching rows whose non-null value is not accepted."""
        value_expr = f"CAST({quoted(self.column)} AS STRING)"
        return f"{value_expr} IS NOT NULL AND NOT {is_in(value_expr, self.accepted)}"

    def violations(self, tables: Tables) -> DataFrame:
        """Return each rejected value as `value_field`, with its row count `n_records`."""
        values = (
            tables[self.table]
            .filter(self.rejected)
            .selectExpr(f"{quoted(self.column)} AS value_field")
        )
        return values.groupBy("value_field").agg(*named(n_records="count(*)"))


@dataclass(frozen=True)
class Relationship:
    """Reports one failure per row whose non-null foreign key `column` matches no `field` in the `parent` table."""

    name: str
    table: str
    column: str
    parent: str
    field: str

    def violations(self, tables: Tables) -> DataFrame:
        """Return the rows whose foreign key has no matching parent row."""
        columns = tables[self.table].columns
        return find_orphan_rows(tables, [self], *columns).select(*columns)


Check = RowCheck | Unique | AcceptedValues | Relationship


def is_missing(value: str) -> str:
    """Build the failure condition for a not-null check."""
    return f"({value} IS NULL)"


def is_greater(value: str, limit: str) -> str:
    """Build the failure condition for a check that `value` does not exceed `limit`."""
    return f"({value} > {limit})"


def is_outside(value: str, low: float | None, high: float | None) -> str:
    """Build the failure condition for an inclusive range check. A bound of None is ignored."""
    return f"({value} < {literal(low)} OR {value} > {literal(high)})"


def find_candidate_violations(table: DataFrame, key: str, condition: str) -> DataFrame:
    """Materialize rows that match a selective `condition` or have a duplicate `key` (null included), for reuse by checks.

    For all other rows, only the key is shuffled. Scans the table once, or twice if there are duplicate keys.
    """
    flagged = table.select(key, *named(_row=f"if({condition}, struct(*), NULL)"))
    groups = flagged.groupBy(key).agg(*named(_rows="count(*)", _row="first(_row)"))
    candidates = checkpoint(groups.filter("_rows > 1 OR _row IS NOT NULL"))
    unique_rows = candidates.filter("_rows = 1").select("_row.*")
    duplicate_keys = candidates.filter("_rows > 1").select(key)
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = join_null_safe(
        table, temporary_table(duplicate_keys), [key], "left_semi"
    )
    return unique_rows.unionByName(temporary_table(duplicate_rows))


def find_duplicate_keys(tables: Tables, checks: Sequence[Unique]) -> DataFrame:
    """Return uniqueness violations as `check_name`, `unique_field` and `n_records`, using a single shuffle."""
    key_dfs = (
        tables[check.table].selectExpr(literal(check.name), quoted(check.column))
        for check in checks
    )
    non_null_keys = (
        reduce(DataFrame.union, key_dfs)
        .toDF("check_name", "unique_field")
        .filter("unique_field IS NOT NULL")
    )
    return (
        non_null_keys.groupBy(*non_null_keys.columns)
        .agg(*named(n_records="count(*)"))
        .filter("n_records > 1")
    )


def find_orphan_rows(
    tables: Tables,
    checks: Sequence[Relationship],
    *columns: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Return one table's relationship violations as `check_name`, `from_field` and `columns`, using a single join.

    Each row is shuffled once per distinct key it contains, regardless of how many checks use that key. It is
    exploded into one row per failed check only after the join, so those rows are adjacent and compress well.
    Passing `max_rows`, an upper bound on the rows per key, avoids a scan.
    """

    def cast_to_string(column: str) -> str:
        return f"CAST({quoted(column)} AS STRING)"

    parent_keys = {}
    check_flags = {}
    failure_exprs = []
    for i, check in enumerate(checks):
        parent_keys[f"_parents_{i}"] = tables[check.parent].select(
            *named(from_field=cast_to_string(check.field))
        )
        check_flags[f"_wanted_{i}"] = f"_keys[{i}] = from_field"
        failure_exprs.append(
            f"if(_wanted_{i} AND coalesce(_parents_{i}, 0) = 0, {literal(check.name)}, NULL)"
        )

    keys_sql = ", ".join(cast_to_string(check.column) for check in checks)
    output_columns = [quoted(name) for name in columns]
    children = tables[checks[0].table].selectExpr(
        f"explode(array_distinct(array({keys_sql}))) AS from_field",
        f"array({keys_sql}) AS _keys",
        *output_columns,
    )
    children = children.filter("from_field IS NOT NULL").select(
        "from_field", *named(**check_flags), *output_columns
    )
    joined = join_lookup(
        children,
        count_rows_by_key(parent_keys, "from_field"),
        ["from_field"],
        max_rows=max_rows,
    )
    results = joined.selectExpr(
        f"explode(array({', '.join(failure_exprs)})) AS check_name",
        "from_field",
        *output_columns,
    )
    return results.filter("check_name IS NOT NULL")


def build_quality_report(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with `check_name`, `model_rows` (the table's row count), `failures` and `status`.

    Regardless of the number of checks, each table is scanned once into observations that are pre-aggregated
    by value before a single shuffle. Each row emits an observation for every value that must be compared across
    rows, plus a bitmask of the row checks it fails. Equal values are aggregated together across all checks.
    """
    observations: dict[str, list[str]] = {}
    counters: dict[str, str] = {}

    def add_observation(
        table: str,
        value: str = "NULL",
        counter: int = -1,
        source: int = -1,
        failed: str = "0L",
    ) -> None:
        observation = named_struct(
            value=f"CAST({value} AS STRING)",
            counter=str(counter),
            source=str(source),
            failed=failed,
        )
        observations.setdefault(table, []).append(observation)

    def add_counter(table: str, value: str) -> str:
        counter_id = len(counters)
        add_observation(table, value, counter=counter_id)
        counters[f"seen_{counter_id}"] = f"count_if(counter = {counter_id})"
        return f"seen_{counter_id}"

    row_count_exprs, failure_exprs, source_id = {}, {}, 0
    for table in dict.fromkeys(check.table for check in checks):
        row_check_indices = [
            i
            for i, check in enumerate(checks)
            if check.table == table and isinstance(check, RowCheck)
        ]
        for group in list(batched(row_check_indices, _PATTERN_BITS)) or [()]:
            bit_exprs = (
                f"if({checks[i].failing}, {1 << bit}L, 0L)"
                for bit, i in enumerate(group)
            )
            add_observation(
                table, source=source_id, failed=" + ".join(["0L", *bit_exprs])
            )
            row_count_exprs[table] = f"if(source = {source_id}, size, 0)"
            failure_exprs |= {
                i: f"{row_count_exprs[table]} * getbit(failed, {bit})"
                for bit, i in enumerate(group)
            }
            source_id += 1
    for i, check in enumerate(checks):
        match check:
            case Unique():
                failure_exprs[i] = (
                    f"int({add_counter(check.table, quoted(check.column))} > 1)"
                )
            case AcceptedValues():
                rejected_count = add_counter(
                    check.table, f"if({check.rejected}, {quoted(check.column)}, NULL)"
                )
                failure_exprs[i] = f"int({rejected_count} > 0)"
            case Relationship():
                parent_count = add_counter(check.parent, quoted(check.field))
                failure_exprs[i] = (
                    f"if({parent_count} = 0, {add_counter(check.table, quoted(check.column))}, 0)"
                )

    exploded = reduce(
        DataFrame.union,
        (
            tables[name].selectExpr(explode_structs(exprs))
            for name, exprs in observations.items()
        ),
    )
    grouped = exploded.filter("value IS NOT NULL OR source >= 0").groupBy(
        "value", "source", "failed"
    )
    result_exprs = (
        named_struct(
            check_name=literal(check.name),
            model_rows=f"coalesce(sum({row_count_exprs[check.table]}), 0)",
            failures=f"coalesce(sum({failure_exprs[i]}), 0)",
        )
        for i, check in enumerate(checks)
    )
    report = grouped.agg(*named(size="count(*)", **counters)).selectExpr(
        explode_structs(result_exprs)
    )
    return report.selectExpr("*", "if(failures = 0, 'pass', 'fail') AS status")
