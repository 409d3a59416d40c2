"""Read, overwrite and publish whole tables."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanbook.sources import folders

logger = logging.getLogger(__name__)

PUBLISH_CONF_PREFIX = "spark.loanbook.publish"

# By default, Spark's text formats truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or directory for table `name` in `data_dir`."""
    return folders.child(data_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a job on Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def cluster_for_write(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Cluster rows so that a partitioned write produces a small number of sorted files.

    Unlike a repartition, a rebalance lets adaptive query execution split a partition value that exceeds
    the advisory partition size across as many tasks as needed.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    return df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to zstd.

    Hex keys make up most of a warehouse. Zstd halves their size; Spark's default, Snappy, cannot compress them.
    """
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite all data at `path` with `df`, even if the session uses dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(
        path, compression=get_parquet_codec(df.sparkSession)
    )


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the Parquet table at `path` and read it back."""
    overwrite(cluster_for_write(df, partition_by, sort_by), path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Destination:
    """A publish target for a table: any Spark data source and its options.

    `location` is optional for connectors that take the table name from `options`.
    """

    format: str
    location: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self | None:
        """The destination set by `spark.loanbook.publish.format`, `.location` and `.option.<name>`, if any."""
        conf = spark.conf.getAll
        prefix = f"{PUBLISH_CONF_PREFIX}.option."
        options = {
            key.removeprefix(prefix): value
            for key, value in conf.items()
            if key.startswith(prefix)
        }
        location = conf.get(f"{PUBLISH_CONF_PREFIX}.location")
        if not location and not options:
            return None
        return cls(conf.get(f"{PUBLISH_CONF_PREFIX}.format", "json"), location, options)


def publish_table(df: DataFrame, destination: Destination | None) -> DataFrame | None:
    """Overwrite `destination` with `df` and read it back. Log a warning and skip if `destination` is None."""
    if destination is None:
        logger.warning("No destination is configured, so no copy is published")
        return None
    options = {
        **(_TIMESTAMP_FORMAT_OPTIONS if destination.format in ("json", "csv") else {}),
        **destination.options,
    }
    df.write.format(destination.format).options(**options).mode("overwrite").save(
        destination.location
    )
    reader = df.sparkSession.read.format(destination.format).options(**options)
    return (
        reader.schema(df.schema).load(destination.location)
        if destination.location
        else reader.load()
    )
