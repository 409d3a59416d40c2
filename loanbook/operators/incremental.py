"""Operators for incremental loads: high-water marks, upserts and deduplication."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.sql import literal, quoted


def get_high_water_mark(df: DataFrame, column: str) -> date | None:
    """Return the maximum of a date or timestamp column, or None if it has no non-null values."""
    return df.selectExpr(f"max({quoted(column)})").first()[0]


def filter_after_high_water_mark(
    df: DataFrame, column: str, high_water_mark: date | None
) -> DataFrame:
    """Return rows strictly after `high_water_mark`. If it is None, return all rows where `column` is not null."""
    return df.filter(
        f"{quoted(column)} {'IS NOT NULL' if high_water_mark is None else '> ' + literal(high_water_mark)}"
    )


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return all rows of `updates`, plus the `target` rows whose key is not in `updates`."""
    return (
        target.join(updates.select(key), key, "left_anti")
        .unionByName(updates)
        .select(*target.columns)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` for each key. Also supports streaming DataFrames."""
    # Unlike a window, an aggregate shuffles only one candidate per key per task, regardless of skew.
    fields = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    latest = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(map(quoted, fields))})) AS _row")
    )
    return latest.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )
