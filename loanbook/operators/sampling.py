"""Exact top-n selection and exact-size random sampling for any n.

`orderBy(...).limit(n)` sends n rows from every task to a single task. These operators instead find
the cutoff from histograms and filter on it, so only the few rows around the cutoff are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.errors import InputError
from loanbook.functions.hashing import surrogate_key
from loanbook.functions.sql import literal, named, quoted
from loanbook.operators.ordered import number_rows
from loanbook.operators.skew import get_max_rows_per_task
from loanbook.sources.scratch import temporary_table

_HISTOGRAM_BITS = 12
_HASH_PREFIX_HEX_DIGITS = 15


def take_smallest_rows(
    df: DataFrame, n: int, key: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the `n` rows with the smallest `key`, a non-null integer column, ordering ties by `tiebreakers`."""
    # Rows around the cutoff stay in a single task through all downstream steps, so keep their number small.
    column = quoted(key)
    max_boundary_rows = get_max_rows_per_task(df.sparkSession) // 10
    stats_exprs = named(low=f"min({column})", high=f"max({column})", size="count(*)")
    low, high, row_count = df.select(*stats_exprs).first()
    if n >= row_count:
        return df

    # Invariant: the result is all rows below `low`, plus `remaining` of the `row_count` rows in [low, high].
    remaining = n
    while row_count > max_boundary_rows and low < high and remaining < row_count:
        shift = max(0, (high - low).bit_length() - _HISTOGRAM_BITS)
        bins = df.filter(f"{column} BETWEEN {low} AND {high}").groupBy(
            F.shiftright(key, shift).alias("bin")
        )
        for _, low, high, row_count in sorted(bins.agg(*stats_exprs).collect()):
            if remaining <= row_count:
                break
            remaining -= row_count

    boundary_df = df.filter(f"{column} BETWEEN {low} AND {high}")
    if remaining < row_count <= max_boundary_rows:
        boundary_df = boundary_df.orderBy(key, *tiebreakers).limit(remaining)
    elif remaining < row_count:
        boundary_df = (
            number_rows(boundary_df, [key], tiebreakers or [key], "_place")
            .filter(f"_place <= {remaining}")
            .drop("_place")
        )
    return (
        boundary_df
        if remaining == n
        else df.filter(f"{column} < {low}").union(boundary_df)
    )


def sample_exact(
    df: DataFrame,
    n: int | None,
    seed: int = 42,
    columns: Sequence[str] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Sample exactly `n` rows without replacement, or return all rows if `n` is None, 0 or at least the row count.

    Selects the rows with the smallest hash of `seed` and `columns` (all columns by default). The sample
    is deterministic across clusters, and a smaller `n` gives a subset. Pass `row_count` if it is known.
    """
    if not n:
        return df
    if n < 0:
        raise InputError(f"the sample size cannot be negative: {n}")
    row_count = df.count() if row_count is None else row_count
    if n >= row_count:
        return df

    columns = columns or df.columns
    hashed_df = df.selectExpr(
        "*", f"{surrogate_key(literal(seed), *map(quoted, columns))} AS _hash"
    )
    if row_count <= get_max_rows_per_task(df.sparkSession):
        return hashed_df.orderBy("_hash", *columns).limit(n).drop("_hash")
    candidates_df = _materialize_lowest_hashes(hashed_df, n, row_count)
    return take_smallest_rows(candidates_df, n, "_ticket", ["_hash", *columns]).drop(
        "_hash", "_ticket"
    )


def _materialize_lowest_hashes(
    hashed_df: DataFrame, n: int, row_count: int
) -> DataFrame:
    """Materialize at least `n` rows with the lowest hashes, adding the hash prefix as the bigint `_ticket`.

    Hashes are uniformly distributed, so one pass is nearly always enough. Oversampling allows for
    duplicate rows, which share a hash.
    """
    fraction = (1.6 * n + 100) / row_count
    hash_prefix_expr = f"CAST(conv(left(_hash, {_HASH_PREFIX_HEX_DIGITS}), 16, 10) AS BIGINT) AS _ticket"
    while fraction < 1:
        upper_bound = (
            f"{int(fraction * 16**_HASH_PREFIX_HEX_DIGITS):0{_HASH_PREFIX_HEX_DIGITS}x}"
        )
        candidates_df = temporary_table(
            hashed_df.filter(f"_hash < '{upper_bound}'").selectExpr(
                "*", hash_prefix_expr
            )
        )
        if candidates_df.count() >= n:
            return candidates_df
        fraction *= 4
    return temporary_table(hashed_df.selectExpr("*", hash_prefix_expr))
