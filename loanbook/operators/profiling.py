"""Exact data profiling: table shape, null counts, frequencies and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.sql import literal, named, quoted, named_struct, explode_structs
from loanbook.operators.ordered import number_rows, with_running_totals
from loanbook.schema import get_string_columns
from loanbook.sources.scratch import checkpoint
from loanbook.sources.tables import create_small_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
HISTOGRAM_SCHEMA = "bin_no int, lower_edge double, upper_edge double, row_count bigint"


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per column with `column_name`, `column_no`, `row_count` and the `aggregates`, in one scan.

    Each aggregate is a SQL template with `{0}` as the column placeholder.
    """
    agg_exprs = {
        f"{name}_{column_no}": template.format(quoted(column))
        for column_no, column in enumerate(columns, 1)
        for name, template in aggregates.items()
    }
    column_structs = (
        named_struct(
            column_name=literal(column),
            column_no=str(column_no),
            row_count="row_count",
            **{name: f"{name}_{column_no}" for name in aggregates},
        )
        for column_no, column in enumerate(columns, 1)
    )
    return df.select(*named(row_count="count(*)", **agg_exprs)).selectExpr(
        explode_structs(column_structs)
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with `row_count`, `column_count` and the column names and types in `columns`."""
    columns = ", ".join(
        f"{name} {data_type.removesuffix('_ntz')}" for name, data_type in df.dtypes
    )
    return df.select(
        *named(
            row_count="count(*)",
            column_count=str(len(df.columns)),
            columns=literal(columns),
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's type, null count and null percentage. Empty strings do not count as null."""
    type_literals = ", ".join(
        literal(data_type.removesuffix("_ntz")) for _, data_type in df.dtypes
    )
    return aggregate_per_column(df, df.columns, filled="count({0})").selectExpr(
        "column_name",
        "column_no",
        f"elt(column_no, {type_literals}) AS data_type",
        "row_count",
        "row_count - filled AS null_count",
        "try_divide(100D * (row_count - filled), row_count) AS null_pct",
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Count nulls, empty strings and characters per string column, as control totals for reconciling a copy."""
    profile_df = aggregate_per_column(
        df,
        get_string_columns(df),
        filled="count({0})",
        empty="count_if({0} = '')",
        chars="sum(length({0}))",
    )
    return profile_df.selectExpr(
        "column_name",
        "row_count",
        "row_count - filled AS null_count",
        "empty AS empty_count",
        "coalesce(chars, 0) AS total_chars",
    )


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's `stored_type`, row, null and exact distinct counts, and numeric min, max and mean."""
    column_structs = (
        named_struct(
            place=str(column_no),
            text=f"string({quoted(name)}{'' if data_type == 'string' else ' + 0'})",
            number=(
                "double(NULL)" if data_type == "string" else f"double({quoted(name)})"
            ),
        )
        for column_no, (name, data_type) in enumerate(df.dtypes, 1)
    )
    counts_df = (
        df.selectExpr(explode_structs(column_structs))
        .groupBy("place", "text", "number")
        .count()
    )
    column_numbers_df = df.sparkSession.range(1, len(df.columns) + 1, numPartitions=1)
    name_literals, type_literals = (
        ", ".join(map(literal, items)) for items in zip(*df.dtypes, strict=True)
    )
    summary_exprs = named(
        column_name=f"elt(place, {name_literals})",
        stored_type=f"elt(place, {type_literals})",
        row_count="sum(count)",
        null_count="sum(if(text IS NULL, count, 0))",
        distinct_count="count(text)",
        min_value="min(number)",
        max_value="max(number)",
        mean_value="sum(number * count) / sum(count) FILTER (WHERE number IS NOT NULL)",
    )
    counts_df = counts_df.union(
        column_numbers_df.selectExpr("int(id)", "NULL", "NULL", "0L")
    )
    return counts_df.groupBy("place").agg(*summary_exprs).drop("place")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column).distinct()


def rank_by_count(
    counts_df: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add each value's `share` and `count_rank` within `keys` to a frequency table, most frequent first."""
    ranked_df = with_running_totals(
        checkpoint(counts_df),
        keys,
        [F.desc(count_column), value_column],
        {"values": "1", "rows": count_column},
    )
    return ranked_df.select(
        *counts_df.columns,
        *named(share=f"{count_column} / total_rows", count_rank="running_values"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct `raw_value` per column, including null, with its `row_count` and `count_rank`."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "raw_value")
    counts_df = unpivoted_df.groupBy("column_name", "raw_value").agg(
        *named(row_count="count(*)")
    )
    return number_rows(
        checkpoint(counts_df),
        ["column_name"],
        [F.desc("row_count"), "raw_value"],
        "count_rank",
    )


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Count rows in equal-width bins between the column's minimum and maximum, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A constant column's
    range is padded by 0.5 on each side; a column with no non-null values produces no bins.
    """
    counts_df = checkpoint(
        df.selectExpr(f"{quoted(column)} AS value").groupBy("value").count()
    ).dropna()
    low, high = counts_df.selectExpr("min(value)", "max(value)").first()
    if low is None:
        return create_small_df(df.sparkSession, [], HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5
    start = literal(float(low))
    width = literal((high - low) / bins)

    def bin_edge_expr(index_expr: str) -> str:
        return f"if({index_expr} = {bins}, {literal(float(high))}, {start} + ({index_expr}) * {width})"

    # Floating-point division can be off by one bin for values on an edge, so correct against the reported edges.
    estimated_df = counts_df.selectExpr(
        "*", f"CAST(coalesce(try_divide(value - {start}, {width}), 0) AS INT) AS guess"
    )
    index_expr = f"guess - int(value < {bin_edge_expr('guess')}) + int(value >= {bin_edge_expr('guess + 1')})"
    binned_df = estimated_df.selectExpr(
        f"least({index_expr} + 1, {bins}) AS bin_no", "count"
    )
    empty_bins_df = df.sparkSession.range(1, bins + 1, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    edge_exprs = named(
        lower_edge=bin_edge_expr("bin_no - 1"), upper_edge=bin_edge_expr("bin_no")
    )
    return (
        binned_df.union(empty_bins_df)
        .groupBy("bin_no")
        .agg(*edge_exprs, *named(row_count="sum(count)"))
    )


def describe_by(
    df: DataFrame, key: str, column: str, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute a column's `count`, `mean`, sample `stddev`, `min`, exact quantiles and `max` per non-null key.

    Quantiles are linearly interpolated. They are computed from cumulative counts of the distinct values,
    because Spark's `percentile` would hold all of a group's values in one task's memory.
    """
    values_df = df.filter(f"{quoted(key)} IS NOT NULL").selectExpr(
        quoted(key), f"{quoted(column)} AS value"
    )
    counts_df = checkpoint(
        values_df.groupBy(key, "value").agg(*named(n="count(value)"))
    )
    cumulative_df = with_running_totals(
        counts_df, [key], ["value"], {"n": "n", "sum": "coalesce(value * n, 0)"}
    )

    def quantile_expr(probability: float) -> str:
        position = f"{literal(probability)} * (total_n - 1)"
        lower, upper = (
            f"min(value) FILTER (WHERE running_n > {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    sum_of_squares = "sum(n * pow(value - try_divide(total_sum, total_n), 2))"
    return cumulative_df.groupBy(key).agg(
        *named(
            count="sum(n)",
            mean="try_divide(sum(value * n), sum(n))",
            stddev=f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))",
            min="min(value)",
            **{
                name: quantile_expr(probability)
                for name, probability in quantiles.items()
            },
            max="max(value)",
        )
    )


def exact_quantiles(
    df: DataFrame, value_exprs: Mapping[str, str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute quantiles of each SQL expression with non-null values. Unlike a sketch, this is partition-independent."""
    unpivoted_df = df.selectExpr(
        explode_structs(
            named_struct(name=literal(name), x=f"double({expr})")
            for name, expr in value_exprs.items()
        )
    )
    named_probabilities = {
        f"q{i}": probability for i, probability in enumerate(probabilities)
    }
    summary_df = describe_by(
        unpivoted_df.filter("x IS NOT NULL"), "name", "x", named_probabilities
    )
    return {
        name: quantiles
        for name, *quantiles in summary_df.select(
            "name", *named_probabilities
        ).collect()
    }
