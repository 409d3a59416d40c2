"""Parquet tables with atomic batch commits.

A plain Parquet append is not atomic: a job that fails while moving its files into place leaves a
partial write. Here each write goes to its own `batch=N` directory and is committed by creating an
empty marker file, so an interrupted write is invisible to readers and a retry overwrites it.
Each table supports only one writer at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanbook.operators.incremental import get_latest_per_key, upsert_by_key
from loanbook.sources import folders
from loanbook.sources.tables import cluster_for_write, overwrite, create_small_df

COMMIT_MARKER = "_COMMITTED"
# Atomically commits a batch and supersedes all earlier batches.
FULL_REFRESH_MARKER = f"{COMMIT_MARKER}_AFRESH"


@dataclass(frozen=True)
class BatchedTable:
    """A table of numbered, immutable batches. `schema` is a DDL string."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def folder(self, batch: int | str) -> str:
        """Return the directory of a batch."""
        return folders.child(self.path, f"batch={batch}")

    def batches(self) -> list[int]:
        """Return the committed batch numbers from the last full refresh onward, in ascending order."""
        markers = self._markers()
        first_batch = max(
            (
                batch
                for batch, marker in markers.items()
                if marker == FULL_REFRESH_MARKER
            ),
            default=0,
        )
        return sorted(batch for batch in markers if batch >= first_batch)

    def superseded(self) -> list[str]:
        """Return the batch directories made obsolete by the last full refresh."""
        return [
            self.folder(batch)
            for batch in sorted(self._markers().keys() - self.batches())
        ]

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Commit `df` as `batch`, which defaults to the next batch number. Do nothing if it is already committed."""
        self._write(df, batch, COMMIT_MARKER)

    def replace(self, df: DataFrame) -> None:
        """Fully refresh the table with `df` as its only batch. The old rows stay visible until the commit."""
        self._write(df, None, FULL_REFRESH_MARKER)

    def read(
        self, batches: Sequence[int] | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Read the given batches, or all current committed batches by default."""
        paths = [
            self.folder(batch)
            for batch in (self.batches() if batches is None else batches)
        ]
        schema = f"{self.schema}, batch bigint"
        if paths:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        else:
            df = create_small_df(self.spark, [], schema)
        return self._conformed(df, *(["batch"] if with_batch else []))

    def read_last(self) -> DataFrame:
        """Read only the latest batch, for tables in which each batch is a full snapshot."""
        return self.read(self.batches()[-1:])

    def _conformed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.selectExpr(*StructType.fromDDL(self.schema).names, *extra_columns)

    def _markers(self) -> dict[int, str]:
        paths = folders.expand_glob(
            self.spark, folders.child(self.folder("*"), f"{COMMIT_MARKER}*")
        )
        matches = (re.search(r"batch=([0-9]+)/(\w+)$", path) for path in paths)
        return {int(match[1]): match[2] for match in matches}

    def _write(self, df: DataFrame, batch: int | None, marker: str) -> None:
        committed_batches = self._markers()
        if batch is None:
            batch = max(committed_batches, default=-1) + 1
        if batch not in committed_batches:
            clustered_df = cluster_for_write(
                self._conformed(df), self.partition_by, self.sort_by
            )
            overwrite(clustered_df, self.folder(batch), self.partition_by)
            folders.create_file(self.spark, folders.child(self.folder(batch), marker))


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    A merge writes only the incoming rows, and `read` applies them to the latest snapshot. Once the
    changes exceed half the snapshot's size they are compacted into a new one, so rewrites scale with
    the volume of changes rather than the number of batches. Old directories are kept for in-flight
    readers; `superseded` lists them for retention cleanup.
    """

    COMPACT_AT_SHARE = 0.5
    COMPACT_AT_BATCHES = 100

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        self.spark = spark
        self.key = key
        self._snapshots = BatchedTable(spark, folders.child(path, "snapshots"), schema)
        self._changes = BatchedTable(spark, folders.child(path, "changes"), schema)

    def batches(self) -> list[int]:
        """Return the merged batch numbers in ascending order."""
        return sorted({*self._snapshots.batches(), *self._changes.batches()})

    def merge(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert `df`, which must be unique by key. Do nothing if `batch` is already merged."""
        merged_batches = self.batches()
        if batch is None:
            batch = max(merged_batches, default=-1) + 1
        if batch in merged_batches:
            return
        (self._changes if merged_batches else self._snapshots).append(df, batch)
        if self._needs_compaction():
            self.compact()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_batches, pending_batches = self._live_batches()
        snapshot_df = self._snapshots.read(snapshot_batches)
        if not pending_batches:
            return snapshot_df
        changes_df = get_latest_per_key(
            self._changes.read(pending_batches, with_batch=True), [self.key], ["batch"]
        )
        return upsert_by_key(snapshot_df, changes_df.drop("batch"), self.key)

    def compact(self) -> None:
        """Compact all pending changes into a new snapshot."""
        _, pending_batches = self._live_batches()
        if pending_batches:
            self._snapshots.append(self.read(), pending_batches[-1])

    def superseded(self) -> list[str]:
        """Return the directories of obsolete snapshots and already compacted changes."""
        snapshot_batches, pending_batches = self._live_batches()
        return [
            table.folder(batch)
            for table, live_batches in (
                (self._snapshots, snapshot_batches),
                (self._changes, pending_batches),
            )
            for batch in table.batches()
            if batch not in live_batches
        ]

    def _live_batches(self) -> tuple[list[int], list[int]]:
        snapshot_batches = self._snapshots.batches()[-1:]
        return snapshot_batches, [
            batch
            for batch in self._changes.batches()
            if batch > max(snapshot_batches, default=-1)
        ]

    def _needs_compaction(self) -> bool:
        def get_size_bytes(table: BatchedTable, batches: list[int]) -> int:
            return sum(
                folders.get_storage_usage(self.spark, table.folder(batch)).bytes
                for batch in batches
            )

        snapshot_batches, pending_batches = self._live_batches()
        if len(pending_batches) >= self.COMPACT_AT_BATCHES:
            return True
        return get_size_bytes(
            self._changes, pending_batches
        ) > self.COMPACT_AT_SHARE * get_size_bytes(self._snapshots, snapshot_batches)
