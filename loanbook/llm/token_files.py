"""Read and write token ids as compact binary files, sorted by `doc_id`.

Each id is replaced by its frequency rank in the corpus, so common tokens fit in one byte of the
variable-length encoding in `varbyte`. Each file is self-contained. Integers are little-endian:

    file  = "SVBTOK01", frame (token id of each rank), block...
    block = uint32 document count, int64 doc_id per document, frame (token counts), frame (token ranks)
    frame = uint32 count, uint32 data size, uint32 CRC-32, control bytes, data bytes

A document's ranks are zero-padded to a multiple of four, so documents never share a control byte.

The output folder also contains a Parquet table, `manifest`, which Spark commits once all tasks finish.
Readers only open files listed in it, so orphaned output from failed or retried tasks is ignored.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.errors import InputError
from loanbook.llm import varbyte
from loanbook.llm.arrays import sizes_to_offsets, from_binary, concat_ranges, to_binary
from loanbook.llm.tasks import rebatch
from loanbook.llm.tokens import Vocabulary, map_token_ids
from loanbook.operators.ordered import with_running_totals
from loanbook.operators.skew import get_shuffle_partitions
from loanbook.shipping import map_batches
from loanbook.sources import folders
from loanbook.sources.scratch import temporary_table

MAGIC = b"SVBTOK01"
MANIFEST = "manifest"
BLOCK_BYTES = 2**17

_MANIFEST_SCHEMA = "file_no int, file string, n_documents bigint, n_tokens bigint"
_BLOCK_HEAD = struct.Struct("<I")
_NUMBERS_HEAD = struct.Struct("<III")


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str
) -> DataFrame:
    """Tokenize the full `text` of `docs`, write it to a new `folder`, and return the manifest.

    Writes one file per shuffle partition. Null text is treated as empty and yields only the end id. Rows
    with a null `doc_id` cannot be ordered and are dropped. Rows with a duplicate `doc_id` are all written,
    in a deterministic order. Frequency ties are broken by token id. Empty input produces no token files.
    """
    spark = docs.sparkSession
    if folders.exists(spark, folders.child(folder, "*")):
        raise InputError(f"{folder} is not empty")
    id_type = vocabulary.narrowest_type()

    def to_record_batch(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": doc_ids, "ids": to_binary(ids.astype(id_type), offsets)}
        )

    # Ranks depend on the whole corpus, so materialize the ids to avoid tokenizing twice.
    tokenized = map_token_ids(
        docs.filter("doc_id IS NOT NULL"),
        vocabulary,
        to_record_batch,
        "doc_id bigint, ids binary",
    )
    tokenized = temporary_table(tokenized, compression="zstd")
    # The broadcast is bounded by the vocabulary size.
    ids_by_rank = spark.sparkContext.broadcast(
        _rank_ids_by_frequency(tokenized, id_type)
    )
    # Encode before sorting so the shuffle is no larger than the output files.
    schema = "doc_id bigint, n_tokens bigint, control binary, data binary"
    encoded = map_batches(
        tokenized,
        lambda batches: _encode_documents(ids_by_rank.value, id_type, batches),
        schema,
    )
    sorted_docs = encoded.repartitionByRange("doc_id").sortWithinPartitions(
        *encoded.columns
    )
    output_uri = folders.qualify_path(spark, folder)
    manifest = map_batches(
        sorted_docs,
        lambda batches: _write_file(output_uri, ids_by_rank.value, batches),
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(folders.child(folder, MANIFEST))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's `file_no`, `file`, `n_documents` and `n_tokens`. `file_no` defines the file order."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(folders.child(folder, MANIFEST))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens`, and `ids` as little-endian uint32."""
    files = with_running_totals(
        read_manifest(spark, folder), [], ["file_no"], {"tokens": "n_tokens"}
    )
    files = files.selectExpr(
        "file", "running_tokens - n_tokens AS start", "running_tokens AS stop"
    )
    read_partition = partial(_read_files, folders.qualify_path(spark, folder))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        files.repartition(get_shuffle_partitions(spark), "file"), read_partition, schema
    )


def read_blocks(
    stream: BinaryIO,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and offsets of each block in an open file, for use by a data loader."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    ids_by_rank = _read_frame(stream)
    while header := stream.read(_BLOCK_HEAD.size):
        (n_documents,) = _BLOCK_HEAD.unpack(header)
        doc_ids = np.frombuffer(stream.read(8 * n_documents), "<i8")
        token_counts = _read_frame(stream).astype(np.int64)
        ranks = _read_frame(stream)[
            concat_ranges(4 * _control_offsets(token_counts)[:-1], token_counts)
        ]
        yield doc_ids, ids_by_rank.take(ranks), sizes_to_offsets(token_counts)


def _control_offsets(token_counts: np.ndarray) -> np.ndarray:
    return sizes_to_offsets(varbyte.control_size(token_counts))


def _rank_ids_by_frequency(tokenized: DataFrame, id_type: str) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "ids", 2**22):
            counts = np.bincount(from_binary(batch["ids"], id_type)[0])
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    partial_counts = map_batches(
        tokenized.select("ids"), count_tokens, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return totals.sort_by([("count", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()


def _encode_documents(
    ids_by_rank: np.ndarray, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    for batch in rebatch(batches, "ids"):
        ids, offsets = from_binary(batch["ids"], id_type)
        token_counts = np.diff(offsets)
        control, data = varbyte.encode(
            np.insert(
                ranks_by_id.take(ids), np.repeat(offsets[1:], -token_counts % 4), 0
            )
        )
        control_offsets = _control_offsets(token_counts)
        data_offsets = sizes_to_offsets(varbyte.data_sizes(control))[control_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "control": to_binary(np.frombuffer(control, np.uint8), control_offsets),
                "data": to_binary(np.frombuffer(data, np.uint8), data_offsets),
            }
        )


def _write_file(
    folder: str, ids_by_rank: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = rebatch(batches, "data", BLOCK_BYTES)
    if (first_block := next(blocks, None)) is None:
        return
    file_no = TaskContext.get().partitionId()
    # Use a unique name per task attempt so that two attempts never write to the same file.
    file_name = f"tokens-{file_no:06d}-{uuid.uuid4().hex[:8]}.svb"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    n_documents = n_tokens = 0
    with filesystem.open_output_stream(folders.child(path, file_name)) as stream:
        stream.write(MAGIC + _encode_frame(ids_by_rank))
        for block in chain([first_block], blocks):
            token_counts = block["n_tokens"].to_numpy()
            control, data = (
                from_binary(block[column])[0].tobytes()
                for column in ("control", "data")
            )
            stream.write(
                _BLOCK_HEAD.pack(len(block))
                + block["doc_id"].to_numpy().astype("<i8").tobytes()
            )
            stream.write(
                _encode_frame(token_counts)
                + _pack_frame(4 * len(control), control, data)
            )
            n_documents, n_tokens = (
                n_documents + len(block),
                n_tokens + token_counts.sum(),
            )
    entry = {
        "file_no": np.int32([file_no]),
        "file": [file_name],
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
    }
    yield pa.record_batch(entry)


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, path = _resolve_filesystem(folders.child(folder, entry["file"]))
        start = entry["start"]
        with filesystem.open_input_stream(path, buffer_size=2**22) as stream:
            for doc_ids, ids, offsets in read_blocks(stream):
                columns = [
                    doc_ids,
                    start + offsets[:-1],
                    np.diff(offsets),
                    to_binary(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += len(ids)
        if start != entry["stop"]:
            raise ValueError(
                f"{path} does not hold as many tokens as the manifest says"
            )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and a path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _encode_frame(values: np.ndarray) -> bytes:
    return _pack_frame(len(values), *varbyte.encode(values))


def _pack_frame(count: int, control: bytes, data: bytes) -> bytes:
    return (
        _NUMBERS_HEAD.pack(count, len(data), zlib.crc32(data, zlib.crc32(control)))
        + control
        + data
    )


def _read_frame(stream: BinaryIO) -> np.ndarray:
    count, data_size, checksum = _NUMBERS_HEAD.unpack(stream.read(_NUMBERS_HEAD.size))
    control = stream.read(varbyte.control_size(count))
    data = stream.read(data_size)
    if zlib.crc32(data, zlib.crc32(control)) != checksum:
        raise ValueError("the token file is damaged")
    return varbyte.decode(control, data, count)
