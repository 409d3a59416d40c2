"""Row numbers, running totals and top-k within groups of any size.

A window sorts each group in a single task. Hot keys are instead range partitioned across tasks.
Each partition is processed independently, then offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.sql import named, quoted, named_struct
from loanbook.operators.joins import join_null_safe
from loanbook.operators.skew import route_by_group_size, get_shuffle_partitions
from loanbook.sources.scratch import materialize_with_cleanup, temporary_table

Order = Sequence[str | Column]

FILE_POSITION = named_struct(
    file="_metadata.file_path",
    block="_metadata.file_block_start",
    place="monotonically_increasing_id()",
)


def over(keys: Sequence[str], order_and_frame: str = "") -> str:
    """Build a SQL OVER clause partitioned by `keys`."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    return f"OVER ({partition_clause} {order_and_frame})"


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Range partition and sort rows, adding the partition ID `_slice` and a `_position` consecutive within it.

    Range partitioning cannot split equal rows, so each row first gets a unique ID as a tiebreaker. Both
    steps are materialized so that task retries cannot assign different IDs. Only the second is retained.
    """
    sort_columns = [*keys, *order_by, "_copy"]

    def build_sorted_partitions() -> DataFrame:
        with_id_df = temporary_table(
            df.withColumn("_copy", F.monotonically_increasing_id())
        )
        partitioned_df = with_id_df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *sort_columns
        )
        partitioned_df = partitioned_df.sortWithinPartitions(*sort_columns).drop(
            "_copy"
        )
        return partitioned_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )

    return materialize_with_cleanup(build_sorted_partitions)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_column: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint `output_column`. Nulls sort first.

    `max_rows` is the size of the largest group, if known.
    """

    def number_with_window(input_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return input_df.withColumn(
            output_column, F.row_number().over(window).cast("bigint")
        )

    def number_skewed_groups(input_df: DataFrame) -> DataFrame:
        partitioned_df = range_partition_and_sort(input_df, keys, order_by)
        stats_df = partitioned_df.groupBy(*keys, "_slice").agg(
            *named(_rows="count(*)", _last="max(_position)")
        )
        offsets_df = stats_df.select(
            *keys,
            "_slice",
            *named(_shift=f"sum(_rows) {over(keys, 'ORDER BY _slice')} - _last"),
        )
        numbered_df = _join_partition_stats(
            partitioned_df, offsets_df, keys
        ).withColumn(output_column, F.expr("_position + _shift"))
        return numbered_df.drop("_slice", "_position", "_shift")

    return route_by_group_size(
        df, keys, number_with_window, number_skewed_groups, max_rows
    )


def with_row_numbers(
    scan_df: DataFrame, position_expr: str = FILE_POSITION
) -> DataFrame:
    """Prepend a 1-based `row_no` column to a file scan, in file order.

    `position_expr` is a SQL struct of the row's `file`, its `block` in the file and its order in the block (`place`).
    """
    positioned_df = temporary_table(scan_df.selectExpr("*", f"{position_expr} AS _at"))
    positioned_df = positioned_df.selectExpr(
        "*", "_at.file AS _file", "_at.block AS _block"
    )
    # This unpartitioned window processes only one row per input block.
    offset_expr = "sum(count(*)) OVER (ORDER BY _file, _block) - count(*)"
    offsets_df = positioned_df.groupBy("_file", "_block").agg(
        *named(_before=offset_expr)
    )
    row_no_expr = "_before + row_number() OVER (PARTITION BY _file, _block ORDER BY _at.place) AS row_no"
    return positioned_df.join(offsets_df, ["_file", "_block"]).selectExpr(
        row_no_expr, *map(quoted, scan_df.columns)
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, str]
) -> DataFrame:
    """Add the cumulative sum `running_<name>`, including the current row, and the group total `total_<name>`.

    `amounts` maps each name to a non-null SQL expression to sum.
    """

    def add_window_sums(
        input_df: DataFrame, partition_keys: Sequence[str], sort_columns: Order
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_columns)
        frames = {
            "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
            "total": window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        return input_df.withColumns(
            {
                f"{prefix}_{name}": F.expr(f"sum({amount})").over(frame)
                for name, amount in amounts.items()
                for prefix, frame in frames.items()
            }
        )

    def sum_skewed_groups(input_df: DataFrame) -> DataFrame:
        partitioned_df = range_partition_and_sort(input_df, keys, order_by)
        preceding_window = over(
            keys, "ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        stats_exprs, output_exprs = {}, {}
        for name, amount in amounts.items():
            stats_exprs[f"_before_{name}"] = (
                f"coalesce(sum(sum({amount})) {preceding_window}, 0)"
            )
            stats_exprs[f"_total_{name}"] = f"sum(sum({amount})) {over(keys)}"
            output_exprs[f"running_{name}"] = f"running_{name} + _before_{name}"
            output_exprs[f"total_{name}"] = f"_total_{name}"
        stats_df = partitioned_df.groupBy(*keys, "_slice").agg(*named(**stats_exprs))
        joined_df = _join_partition_stats(
            add_window_sums(partitioned_df, [*keys, "_slice"], ["_position"]),
            stats_df,
            keys,
        )
        return joined_df.select(*input_df.columns, *named(**output_exprs))

    return route_by_group_size(
        df,
        keys,
        lambda input_df: add_window_sums(input_df, keys, order_by),
        sum_skewed_groups,
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, output_column: str
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `output_column`.

    For `k` up to 1,000, Spark also applies the limit in each map task, which reduces skewed groups
    before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_column, rank).filter(
        f"{quoted(output_column)} <= {k:d}"
    )


def _join_partition_stats(
    partitioned_df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # With range partitioning, `stats_df` has at most one row per hot key plus one per shuffle partition.
    # Materializing it gives Spark its actual size, so it is broadcast when small enough.
    return join_null_safe(partitioned_df, temporary_table(stats_df), [*keys, "_slice"])
