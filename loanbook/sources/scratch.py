"""Materialize intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loanbook.errors import InputError
from loanbook.sources import folders

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not root_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise InputError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        root_dir = tempfile.mkdtemp(prefix="loanbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory, deleted when the application or enclosing `materialize_with_cleanup` ends."""
    scratch_dir = folders.child(
        get_scratch_root(spark), f"loanbook-{label}-{uuid.uuid4().hex}"
    )
    cleanup = folders.create_temp_folder(spark, scratch_dir)
    if stack := _cleanup_stack.get():
        stack.callback(cleanup)
    return scratch_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage. Best for narrow results that are read back in full."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def temporary_table(
    df: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialize `df` as Parquet, so that later reads get pruning and accurate size statistics."""
    path = folders.child(create_scratch_dir(df.sparkSession, "table"), "rows")
    df.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` as a temporary table, then delete its intermediate scratch directories."""
    with ExitStack() as stack:
        token = _cleanup_stack.set(stack)
        try:
            result = build_df()
        finally:
            _cleanup_stack.reset(token)
        return temporary_table(result)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
