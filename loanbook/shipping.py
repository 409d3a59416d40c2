"""Distribute this package to the executors for the few steps that run Python on them."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanbook.sources import folders
from loanbook.sources.scratch import get_scratch_root

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors via a zip file in shared storage."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it was imported from an archive already passed to `--py-files`.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        staging_dir = folders.child(
            get_scratch_root(spark), f"loanbook-code-{uuid.uuid4().hex}"
        )
        folders.create_temp_folder(spark, staging_dir)
        zip_path = folders.child(staging_dir, "loanbook-modules.zip")
        folders.create_file(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(folders.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Ship this package to the executors and apply `func`, which may be a `partial`, with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)
