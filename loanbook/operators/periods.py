"""Validity periods built from consecutive observations of the same state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanbook.functions.sql import named
from loanbook.operators.ordered import over, range_partition_and_sort
from loanbook.operators.skew import route_by_group_size

_PERIOD_COLUMNS = ("key", "valid_from", "valid_to", "state", "observations")


def build_state_periods(
    df: DataFrame, key: str, time_column: str, state_column: str
) -> DataFrame:
    """Return one row per run of the same state, with `valid_from`, `valid_to` and its number of `observations`.

    Each key must have at most one observation per `time_column` value. Its last run has a null `valid_to`.
    """
    observed = df.select(key, time_column, state_column).toDF("key", "time", "state")
    periods_df = route_by_group_size(
        observed,
        ["key"],
        lambda input_df: _find_state_runs(input_df, ["key"]).select(*_PERIOD_COLUMNS),
        _find_state_runs_partitioned,
    )
    return periods_df.withColumnsRenamed({"key": key, "state": state_column})


def _find_state_runs(observed: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    time_window = over(partition_keys, "ORDER BY time")
    lagged_df = observed.select(
        "*",
        *named(
            place=f"row_number() {time_window}",
            previous=f"lag(state) {time_window}",
            group_size=f"count(*) {over(partition_keys)}",
        ),
    )
    return lagged_df.filter("place = 1 OR state IS DISTINCT FROM previous").select(
        "key",
        "state",
        *named(
            is_first="place = 1",
            valid_from="time",
            valid_to=f"lead(time) {time_window}",
            observations=f"coalesce(lead(place) {time_window}, group_size + 1) - place",
        ),
    )


def _find_state_runs_partitioned(observed: DataFrame) -> DataFrame:
    """Find each key's runs within range partitions, then merge runs that span partition boundaries."""
    runs_df = _find_state_runs(
        range_partition_and_sort(observed, ["key"], ["time"]), ["key", "_slice"]
    )
    is_boundary_run = "(is_first OR valid_to IS NULL)"

    # Each key has at most two boundary runs per partition, so these windows are small.
    run_window = over(["key"], "ORDER BY valid_from")
    boundary_runs_df = runs_df.filter(is_boundary_run).select(
        "*",
        *named(
            continues=f"lag(valid_to) {run_window} IS NULL AND state <=> lag(state) {run_window}",
            ends_at=f"coalesce(valid_to, lead(valid_from) {run_window})",
        ),
    )
    numbered_df = boundary_runs_df.selectExpr(
        "*", f"count_if(NOT continues) {run_window} AS run_no"
    )
    merged_df = numbered_df.groupBy("key", "run_no", "state").agg(
        *named(
            valid_from="min(valid_from)",
            valid_to="max_by(ends_at, valid_from)",
            observations="sum(observations)",
        )
    )
    return (
        runs_df.filter(f"NOT {is_boundary_run}")
        .select(*_PERIOD_COLUMNS)
        .unionByName(merged_df.select(*_PERIOD_COLUMNS))
    )
