"""Convert a stream of record versions into a signed changelog for incremental aggregation."""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loanbook.functions.sql import named, quoted
from loanbook.shipping import map_batches

_STATE_SCHEMA = "time bigint, serial bigint, values string"
_CHANGE_SCHEMA = "values string, sign int"
# Pack each version into one string: PySpark builds a pandas Series per column for every key,
# which is far more expensive than splitting a string.
_VERSION_EXPR = (
    f"concat_ws(' ', coalesce(time, {-(2**63)}), coalesce(serial, {-(2**63)}), values)"
)


def build_changelog(
    stream: DataFrame,
    key_col: str,
    time_col: str,
    sequence_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Emit new values (`sign` 1) and retract old ones (`sign` -1) when a key's latest version changes in `columns`.

    Versions are ordered by `time_col`, then `sequence_col`, with nulls lowest. The state store holds only the
    latest version per key. A built-in aggregate could track it too, but would not emit the previous values.
    """
    # Use indexes as field names to reduce shuffle size. State from older jobs may still use the column names.
    indexed_cols = [F.col(name).alias(str(idx)) for idx, name in enumerate(columns)]
    values_schema = stream.select(*indexed_cols, *columns).schema
    values = F.to_json(F.struct(*indexed_cols)).alias("values")
    micros = (
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {quoted(time_col)})"
    )
    versions = stream.select(
        *named(
            key=quoted(key_col), time=micros, serial=f"bigint({quoted(sequence_col)})"
        ),
        values,
    )
    candidates = map_batches(versions, _deduplicate_arrow_batches, versions.schema)
    grouped = candidates.select("key", *named(version=_VERSION_EXPR)).groupBy("key")
    changes = grouped.applyInPandasWithState(
        _update_key_state,
        _CHANGE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    parsed = changes.select(
        F.from_json("values", values_schema).alias("values"), "sign"
    )
    output_exprs = {
        name: f"coalesce(values.`{idx}`, values.{quoted(name)})"
        for idx, name in enumerate(columns)
    }
    return parsed.select(*named(**output_exprs), "sign")


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest version per key in each Arrow batch, to reduce hot-key skew before the shuffle."""
    for batch in batches:
        sorted_batch = batch.sort_by([("time", "descending"), ("serial", "descending")])
        yield sorted_batch.take(
            pc.index_in(sorted_batch["key"].unique(), sorted_batch["key"])
        )


def _update_key_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    versions = (
        version.split(" ", 2)
        for frame in frames
        for _, version in frame.to_numpy().tolist()
    )
    latest = max(
        (int(timestamp), int(sequence_no), values)
        for timestamp, sequence_no, values in versions
    )
    if not state.exists:
        yield _build_change_row(latest[-1], 1)
    elif latest <= state.get:
        return
    elif latest[-1] != state.get[-1]:
        yield _build_change_row(latest[-1], 1)
        yield _build_change_row(state.get[-1], -1)
    state.update(latest)


@lru_cache(maxsize=1_024)
def _build_change_row(values: str, sign: int) -> pd.DataFrame:
    """Build one changelog row. PySpark never mutates it, so it is safe to cache and share across keys."""
    return pd.DataFrame({"values": [values], "sign": [sign]})
