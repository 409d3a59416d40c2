"""Helpers for running NumPy code on size-limited batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loanbook.llm.arrays import sizes_to_offsets
from loanbook.shipping import ship_library

# Small enough for NumPy's temporary arrays to stay in the CPU cache.
BATCH_BYTES = 2**18
BATCH_ROWS = 10_000


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` (as bigint) and sanitized `text`, to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text("text"))


def iter_batch_slices(
    values: pa.Array, max_bytes: int = BATCH_BYTES, max_rows: int = BATCH_ROWS
) -> Iterator[slice]:
    """Yield slices of a string or binary array within both limits. An oversized value gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def rebatch(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split each record batch into size-limited batches by applying `iter_batch_slices` to `column`."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch[column], max_bytes, max_rows):
            yield batch[batch_slice]


def batch_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array | np.ndarray | list],
    result_type: str,
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `function` on non-null strings or binaries, batched by `iter_batch_slices`."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(values: pa.Array) -> pa.Array:
        chunks = [
            pa.array(function(values[batch_slice]), arrow_type)
            for batch_slice in iter_batch_slices(values, max_bytes, max_rows)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply, result_type)
