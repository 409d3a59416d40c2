"""File system utilities for any storage that Spark can access."""

import re
from collections.abc import Callable
from contextlib import closing
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import SparkSession

from loanbook.errors import InputError


class StorageUsage(NamedTuple):
    """A table's file count and total size in bytes."""

    files: int
    bytes: int


def child(folder: str, *segments: str) -> str:
    """Join path segments onto `folder`. Unlike `pathlib`, this preserves URI schemes."""
    return "/".join([str(folder).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def normalize_uri(uri: str) -> str:
    """Normalize a URI that has no host, since Spark emits both `file:/a` and `file:///a`."""
    return uri.replace(":///", ":/", 1)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_storage_usage(spark: SparkSession, path: str) -> StorageUsage:
    """Return the number and total size of the files at or under `path`."""
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first `count` bytes of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = _resolve(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(count))


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_temp_folder(spark: SparkSession, folder: str) -> Callable[[], bool]:
    """Create a new directory that is deleted on application exit, and return a callback to delete it sooner."""
    fs, hadoop_path = _resolve(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the new folder {folder}")
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise an `InputError` if any path equals another or is nested under it."""
    for inner, outer in permutations(paths, 2):
        if child(qualify_path(spark, inner), "").startswith(
            child(qualify_path(spark, outer), "")
        ):
            raise InputError(
                f"{inner} lies within {outer}: writing one would destroy or pollute the other"
            )
