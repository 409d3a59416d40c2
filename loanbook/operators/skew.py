"""Data skew handling: detect hot keys, which have too many rows for a single task.

Aggregations do not need this, because Spark partially aggregates rows before the shuffle. Windows
and joins do: they route hot keys to a separate code path that spreads them across tasks. Both paths
are exact, so the sampling here affects only performance.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.sql import quoted
from loanbook.sources.scratch import checkpoint
from loanbook.sources.tables import create_small_df

MAX_ROWS_PER_TASK_CONF = "spark.loanbook.maxGroupRowsPerTask"
DEFAULT_MAX_ROWS_PER_TASK = 200_000

# Tables of keys or key hashes are broadcast up to this many rows; larger ones use a regular join.
MAX_BROADCAST_KEYS = 1_000_000
# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 100


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(MAX_ROWS_PER_TASK_CONF, str(DEFAULT_MAX_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to a repartition stops adaptive query execution from coalescing partitions by
    byte size, which is a poor measure of work for duplicate rows or rows that fan out in a join.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / get_max_rows_per_task(spark))


def materialize_keys(keys: DataFrame) -> DataFrame | None:
    """Materialize a narrow table of keys for reuse, broadcasting it if small enough. Return None if it is empty."""
    rows = keys.take(MAX_BROADCAST_KEYS + 1)
    if len(rows) > MAX_BROADCAST_KEYS:
        return checkpoint(keys)
    return (
        F.broadcast(create_small_df(keys.sparkSession, rows, keys.schema.toDDL()))
        if rows
        else None
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame | None:
    """Return the hashes of all hot values of `keys` for use with `by_heat`, or None if there are none.

    `max_rows` is a known upper bound on group size. Sampling is skipped if it is within the per-task limit.
    """
    threshold = get_max_rows_per_task(df.sparkSession)
    fraction = get_sample_fraction(df.sparkSession)
    if max_rows is not None and max_rows <= threshold:
        return None
    counts_df = (
        df.sample(fraction, seed=0)
        .groupBy(F.expr(f"{_key_hash_expr(keys)} AS _hot"))
        .count()
    )
    return materialize_keys(
        counts_df.filter(f"count > {threshold * fraction}").select("_hot")
    )


def by_heat(
    df: DataFrame, keys: Sequence[str], hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (regular rows, hot key rows), using the `hot` key hashes from `find_hot_keys`."""
    is_hot = F.expr(f"{_key_hash_expr(keys)} = _hot")
    return df.join(hot, is_hot, "left_anti"), df.join(hot, is_hot, "left_semi")


def route_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_skewed: Callable[[DataFrame], DataFrame],
    max_rows: int | None = None,
) -> DataFrame:
    """Apply `transform_regular` to groups that fit in a single task and `transform_skewed` to the rest."""
    hot_keys_df = find_hot_keys(df, keys, max_rows)
    if hot_keys_df is None:
        return transform_regular(df)
    if not keys:
        return transform_skewed(df)
    regular_df, skewed_df = by_heat(df, keys, hot_keys_df)
    return transform_regular(regular_df).unionByName(transform_skewed(skewed_df))


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})" if keys else "0L"
