"""Approximate data profiling. Each profile takes one scan and shuffles fixed-size sketches instead of values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanbook.functions.sql import named, quoted
from loanbook.operators.profiling import aggregate_per_column

# 2^14 entries give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact `filled_count` and HyperLogLog `distinct_estimate` of non-null values."""
    # Hash the values first, because the sketch ignores empty strings.
    estimate_template = f"hll_sketch_estimate(hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {SKETCH_BITS}))"
    profile_df = aggregate_per_column(
        df, columns, filled_count="count({0})", distinct_estimate=estimate_template
    )
    return profile_df.select("column_name", "filled_count", "distinct_estimate")


def estimate_quantiles(
    df: DataFrame, key: str, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact `value_count` and percentile `estimate` per key, `measure` and `pct`, skipping all-null groups."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    unpivoted_df = df.unpivot([key], list(measures), "measure", "value")
    estimates_df = unpivoted_df.groupBy(key, "measure").agg(
        *named(
            value_count="count(value)",
            estimates=f"percentile_approx(value, array({probabilities}), {QUANTILE_ACCURACY})",
        )
    )
    percentile_map_expr = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), estimates)"
    )
    exploded_df = estimates_df.filter("value_count > 0").selectExpr(
        "*", f"explode({percentile_map_expr}) AS (pct, estimate)"
    )
    return exploded_df.select(key, "measure", "pct", "value_count", "estimate")


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return each `value` found in at least a `min_support` fraction of non-null rows, with a row count `estimate`.

    The estimation error is below `min_support` / 4, so values with support below `min_support` / 2 are never reported.
    """
    quoted_column = quoted(column)
    k = round(2 / min_support)
    non_null_df = df.filter(f"{quoted_column} IS NOT NULL")
    summary_df = non_null_df.select(
        *named(filled="count(*)", top=f"approx_top_k({quoted_column}, {k}, {8 * k})")
    )
    frequent_df = summary_df.selectExpr("filled", "inline(top)").filter(
        f"count >= {0.75 * min_support} * filled"
    )
    return frequent_df.selectExpr("item AS value", "count AS estimate")


def theta_sketch_expr(value: str) -> str:
    """Return a SQL aggregate that builds a theta sketch, which is unaffected by row order or duplicates."""
    return f"theta_sketch_agg({value}, {SKETCH_BITS})"


def theta_union_expr(sketch: str) -> str:
    """Return a SQL aggregate that computes the union of theta sketches."""
    return f"theta_union_agg({sketch}, {SKETCH_BITS})"


def theta_estimate_expr(sketch: str) -> str:
    """Return a SQL expression for a theta sketch's estimated distinct count."""
    return f"theta_sketch_estimate({sketch})"
