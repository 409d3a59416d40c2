"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.sql import named, quoted
from loanbook.operators.skew import (
    by_heat,
    find_hot_keys,
    get_shuffle_partitions,
    materialize_keys,
    get_max_rows_per_task,
)
from loanbook.sources.scratch import checkpoint


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns of `left`."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_rows: int | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` that has at most one row per key.

    Rows with a hot key are joined separately to the matching lookup rows. That subset is small enough to
    broadcast, so the hot rows are never shuffled.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(rows, keys, max_rows)
    if hot_keys is None:
        return rows.join(lookup, keys, how)
    regular_rows, hot_rows = by_heat(rows, keys, hot_keys)
    hot_lookup = materialize_keys(by_heat(lookup, keys, hot_keys)[1]) or lookup.limit(0)
    return regular_rows.join(lookup, keys, how).unionByName(
        hot_rows.join(hot_lookup, keys, how)
    )


def count_rows_by_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per value of `key`, including null, with one count column named after each table."""
    tagged = [
        table.selectExpr(quoted(key), f"{i} AS _table")
        for i, table in enumerate(tables.values())
    ]
    count_exprs = {name: f"count_if(_table = {i})" for i, name in enumerate(tables)}
    return reduce(DataFrame.union, tagged).groupBy(key).agg(*named(**count_exprs))


def compute_join_sizes(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return `count_rows_by_key` for the first table's keys, plus each key's `star_join` row count as `joined_rows`.

    Does not run the join. Counts that overflow 64 bits are capped at the maximum bigint.
    """
    first, *others = map(quoted, tables)
    product = reduce(
        lambda acc, column: f"try_multiply({acc}, greatest({column}, 1))", others, first
    )
    joined_rows = (
        f"if({quoted(key)} IS NULL, {first}, coalesce({product}, {2**63 - 1}))"
    )
    return (
        count_rows_by_key(tables, key)
        .filter(f"{first} > 0")
        .select("*", *named(joined_rows=joined_rows))
    )


def star_join(fact: DataFrame, dimensions: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join `fact` to each dimension on `key`, which may have duplicates in any of the tables.

    Each table is shuffled once. A key whose join output is too large for one task is salted over a grid with
    one axis per table. Each row gets a salt on its own table's axis and is replicated along the other axes,
    so every combination of rows is joined in exactly one cell and no cell is too large.
    """
    tables = [
        fact,
        *(dimension.filter(f"{quoted(key)} IS NOT NULL") for dimension in dimensions),
    ]
    salt_grids = _plan_salt_grids(tables, key)
    if salt_grids is None:
        return reduce(lambda left, right: left.join(right, key, "left"), tables)

    joined = _salt_rows(fact, 0, salt_grids, key).repartition(
        get_shuffle_partitions(fact.sparkSession), key, "_cell"
    )
    for axis, dimension in enumerate(tables[1:], 1):
        salted_dimension = (
            _salt_rows(dimension, axis, salt_grids, key)
            .drop("_sides")
            .withColumn("_matched", F.lit(True))
        )
        # If this dimension has multiple salt buckets, drop unmatched rows: their matches are in other cells.
        keep_condition = f"_matched OR coalesce(_sides[{axis}], 1) = 1"
        joined = (
            joined.join(salted_dimension, [key, "_cell"], "left")
            .filter(keep_condition)
            .drop("_matched")
        )
    return joined.drop("_cell", "_sides")


def _plan_salt_grids(tables: Sequence[DataFrame], key: str) -> DataFrame | None:
    """Return each hot key's grid shape as `_sides`, the number of salt buckets for each table."""
    limit = get_max_rows_per_task(tables[0].sparkSession)
    count_cols = [f"_rows_{i}" for i in range(len(tables))]
    hot_keys = compute_join_sizes(
        dict(zip(count_cols, tables, strict=True)), key
    ).filter(f"joined_rows > {limit}")
    row_counts = hot_keys.selectExpr(
        quoted(key),
        f"transform(array({', '.join(count_cols)}), n -> greatest(n, 1D)) AS _rows",
    )
    # Leave the smallest tables unsplit. Split the rest into equal-sized buckets, targeting a quarter of the limit per cell.
    budgets = [
        " / ".join([str(limit / 4), *(f"sort_array(_rows)[{j}]" for j in range(i))])
        for i in range(len(tables))
    ]
    bucket_size = f"greatest(1, {', '.join(f'pow({budget}, 1D / {len(tables) - i})' for i, budget in enumerate(budgets))})"
    return materialize_keys(
        row_counts.selectExpr(
            quoted(key), f"transform(_rows, n -> ceil(n / {bucket_size})) AS _sides"
        )
    )


def _salt_rows(
    table: DataFrame, axis: int, salt_grids: DataFrame, key: str
) -> DataFrame:
    with_grids = join_null_safe(table, salt_grids, [key], "left")
    # Duplicate rows differ only by position, which can change on task retry, so checkpoint the assigned salts.
    salt_expr = f"pmod(xxhash64(monotonically_increasing_id()), _sides[{axis}]) AS _own"
    salted = checkpoint(
        with_grids.filter("_sides IS NOT NULL").selectExpr("*", salt_expr)
    )

    # Cells are numbered with the first axis varying fastest.
    def count_cells(axes: str) -> str:
        return f"aggregate({axes}, 1L, (cells, side) -> cells * side)"

    stride = count_cells(f"slice(_sides, 1, {axis})")
    outer_cells = count_cells(f"slice(_sides, {axis + 2}, size(_sides))")
    replicated = salted.selectExpr(
        "*", f"{stride} AS _stride", f"explode(sequence(0, {outer_cells} - 1)) AS _high"
    )
    replicated = replicated.selectExpr("*", "explode(sequence(0, _stride - 1)) AS _low")
    with_cells = replicated.select(
        *with_grids.columns,
        *named(_cell=f"(_high * _sides[{axis}] + _own) * _stride + _low"),
    )
    return with_cells.union(with_grids.filter("_sides IS NULL").selectExpr("*", "0L"))
