"""Shared components of the streaming jobs: the report source, a restartable runner and state helpers."""

import re
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions.sql import named
from loanbook.schema import REPORT_SCHEMA
from loanbook.sources import folders
from loanbook.sources.batches import BatchedTable, KeyedTable
from loanbook.sources.scratch import cached

FILES_PER_BATCH = 1_000

# Late reports are always accepted, so state is never evicted and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Starting a query temporarily changes session-wide settings, so queries start one at a time.
_QUERY_START_LOCK = threading.Lock()


def stream_reports(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw loan reports from existing and newly arriving Parquet files at `path`."""
    # The file source treats a plain path as a directory. A glob can also match a single file.
    pattern = re.sub(r"\.parquet$", "[.]parquet", str(path))
    return (
        spark.readStream.schema(REPORT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch of `updates` to stored tables.

    `apply` must commit to `table` last, using the batch ID. That commit marks the batch as
    complete, so a batch that Spark replays after a restart is applied exactly once.
    """

    folder: str
    updates: DataFrame
    table: BatchedTable | KeyedTable
    apply: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like `1 minute`; without one, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _QUERY_START_LOCK, _apply_default_settings(
            self.updates.sparkSession, STATE_SETTINGS
        ):
            writer = (
                self.updates.writeStream.outputMode("update")
                .trigger(**trigger)
                .foreachBatch(self._apply_once)
            )
            return writer.option(
                "checkpointLocation", folders.child(self.folder, "checkpoint")
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the stored result."""
        self.start().awaitTermination()
        return self.result()

    def _apply_once(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.batches():
            # The batch is already committed, but the state store only advances if it is evaluated.
            updates.write.format("noop").mode("append").save()
        else:
            self.apply(updates, batch_id)


@contextmanager
def computed(updates: DataFrame) -> Iterator[None]:
    """Fully materialize a micro-batch and keep it cached for reuse within the block."""
    with cached(updates):
        updates.count()
        yield


def create_seed_stream(
    table: BatchedTable, build_seed_df: Callable[[], DataFrame]
) -> DataFrame:
    """Create a stream that emits all seed rows in a job's first batch only. The rows are computed only once."""
    if not table.batches():
        table.append(build_seed_df())
    return table.spark.readStream.schema(table.schema).parquet(table.folder(0))


def with_occurrence_counts(stream_df: DataFrame) -> DataFrame:
    """Union each distinct row's running count with the input rows, weighted -1. See `filter_first_occurrences`."""
    running_counts_df = stream_df.groupBy(*stream_df.columns).agg(
        *named(_earlier="count(*)")
    )
    return running_counts_df.union(stream_df.selectExpr("*", "-1L"))


def filter_first_occurrences(batch_df: DataFrame) -> DataFrame:
    """Deduplicate a micro-batch from `with_occurrence_counts`, dropping rows seen in earlier batches.

    A row is new if its count in the state store equals its count in this batch. Unlike `dropDuplicates`,
    counting partially aggregates duplicates before the shuffle, so a heavily repeated row causes no task skew.
    """
    prior_counts_df = batch_df.groupBy(*batch_df.columns[:-1]).agg(
        *named(_earlier="sum(_earlier)")
    )
    return prior_counts_df.filter("_earlier = 0").drop("_earlier")


def add_to_totals(
    table: BatchedTable, keys: Sequence[str], increments_df: DataFrame, batch_id: int
) -> None:
    """Add `increments_df` to the latest snapshot of `table`, summing by `keys`, and commit a new snapshot."""
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in increments_df.columns
        if name not in keys
    }
    table.append(
        increments_df.unionByName(table.read_last())
        .groupBy(*keys)
        .agg(*named(**sum_exprs)),
        batch_id,
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not set on the session. A query retains the settings it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
