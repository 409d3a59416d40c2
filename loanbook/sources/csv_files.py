"""Batch and streaming readers for loan CSV files, and utilities for records archived in a table.

`csv_records` determines record boundaries. Every field is read as a string. Empty and missing trailing
fields are null, and extra fields are dropped. A record with malformed quoting still produces one row.
"""

import csv
import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanbook.errors import InputError
from loanbook.functions.parsing import matches
from loanbook.functions.sql import literal
from loanbook.schema import CSV_COLUMNS, CSV_SCHEMA, build_string_schema
from loanbook.sources import folders
from loanbook.sources.csv_records import (
    QUOTED_FIELD,
    WELL_FORMED_RECORD,
    CsvFile,
    read_first_records,
    split_records,
)
from loanbook.sources.scratch import create_scratch_dir

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
RECORDS_PER_CHUNK = 100_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HEADER_BYTES, _HEADER_READERS = 2**16, 32
_HEADER_PATTERN = re.compile(r"[\r\n]*([^\r\n]+)(\r(?!\n))?")
# The lower 33 bits of this ID are the row index within a task.
_IS_FIRST_IN_TASK = f"monotonically_increasing_id() % {2**33} = 0"


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = CSV_SCHEMA,
    numbered: bool = False,
) -> DataFrame:
    """Read a CSV file, directory or glob in parallel, using the same parsing rules for any file size.

    With `schema=None`, column names come from the header. `numbered` adds `row_no`, in file order.
    """
    records, schema = scan_records(spark, list_files(spark, path), schema)
    return split_fields(records, schema, *["row_no"] * numbered)


def scan_csv_head(
    spark: SparkSession,
    path: str,
    n: int,
    schema: StructType | None = CSV_SCHEMA,
    numbered: bool = False,
) -> DataFrame:
    """Return the first `n` rows of `scan_csv` without a full scan."""
    file_headers = filter(
        None, map(partial(_read_header, spark), list_files(spark, path))
    )
    first_header = [entry for entry in [next(file_headers, None)] if entry]
    schema = schema or _schema_from_header(first_header)
    records = read_first_records(
        spark, _validate_headers(chain(first_header, file_headers), schema), n
    )
    return split_fields(records, schema, *["row_no"] * numbered)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the files at a path or glob, sorted by path."""
    if not folders.exists(spark, path):
        raise InputError(f"there are no loan files at {path}")
    paths = map(unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles())
    return sorted(paths, key=lambda file_path: list(map(unquote, file_path.split("/"))))


def scan_records(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = CSV_SCHEMA
) -> tuple[DataFrame, StructType]:
    """Return the files' unparsed records and their schema. Raise `InputError` if a header does not match it."""
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        file_headers = list(filter(None, pool.map(partial(_read_header, spark), paths)))
    schema = schema or _schema_from_header(file_headers)
    return split_records(spark, list(_validate_headers(file_headers, schema))), schema


def split_fields(
    records: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Select `passthrough_cols`, followed by the fields parsed from `record_text`."""
    parsed = records.select(
        *passthrough_cols,
        F.from_csv("record_text", schema.toDDL(), DIALECT).alias("fields"),
    )
    return parsed.select(*passthrough_cols, "fields.*")


def field_count(record_col: str) -> str:
    """Build a SQL expression for a record's field count, which is null if its quoting is malformed."""
    unquoted = f"regexp_replace({record_col}, {literal(QUOTED_FIELD)}, '')"
    return f"if({matches(record_col, WELL_FORMED_RECORD)}, regexp_count({unquoted}, ',') + 1, NULL)"


def stream_file_paths(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the `path` of each new file under `landing_dir`, without opening the files."""
    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.load(landing_dir, schema=_BINARY_FILE_SCHEMA).select("path")


def filter_data_records(records: DataFrame) -> DataFrame:
    """Filter out headers and empty records from the archived records."""
    return records.filter("record_no != 0 AND record_text != ''")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse archived records into loan columns. `is_ragged` flags records with the wrong number of fields."""
    schema = build_string_schema([*CSV_COLUMNS, "unparsed"]).simpleString()
    fields = F.from_csv(
        "record_text", schema, {**DIALECT, "columnNameOfCorruptRecord": "unparsed"}
    )
    parsed = filter_data_records(records).select(
        "record_id", "file_name", fields.alias("fields")
    )
    return parsed.selectExpr(
        "record_id", "file_name", "fields.unparsed IS NOT NULL AS is_ragged", "fields.*"
    ).drop("unparsed")


def restore_files(
    records: DataFrame, records_per_piece: int = RECORDS_PER_CHUNK
) -> str:
    """Write archived records as CSV under `file_name=<name>/` in a temporary directory, and return its path.

    Large files are split into part files, each with its own header, so they can be written in parallel.
    """
    header = literal(",".join(CSV_COLUMNS))
    sort_cols = ["file_name", "record_no", "record_id"]
    lines = filter_data_records(records).select(*sort_cols, "record_text")
    headers = (
        lines.select("file_name")
        .distinct()
        .selectExpr("file_name", "NULL", "NULL", header)
    )
    partitioned = lines.union(headers).repartitionByRange(
        records.count() // records_per_piece + 1, *sort_cols
    )
    sorted_lines = partitioned.sortWithinPartitions(*sort_cols).withColumns(
        {"line": _repair_quoting("record_text"), "is_first": F.expr(_IS_FIRST_IN_TASK)}
    )
    line_expr = rf"if(is_first AND record_no IS NOT NULL, concat({header}, '\n', line), line) AS line"
    output_dir = folders.child(
        create_scratch_dir(records.sparkSession, "files"), "loans"
    )
    sorted_lines.selectExpr("file_name", line_expr).write.partitionBy("file_name").text(
        output_dir
    )
    return output_dir


def _repair_quoting(record_col: str) -> Column:
    """Re-quote malformed records so their boundaries are unambiguous in a file. Leave others unchanged."""
    requoted = F.to_csv(
        F.from_csv(record_col, CSV_SCHEMA.simpleString(), DIALECT), DIALECT
    )
    return F.when(
        F.expr(matches(record_col, WELL_FORMED_RECORD)), F.col(record_col)
    ).otherwise(requoted)


def _read_header(spark: SparkSession, path: str) -> tuple[CsvFile, list[str]] | None:
    """Return a file and its column names, or None if it is blank. Part files are named after their partition."""
    first_bytes = folders.read_first_bytes(spark, path, _HEADER_BYTES)
    header = _HEADER_PATTERN.match(first_bytes.decode("utf-8-sig", "replace"))
    if len(first_bytes) == _HEADER_BYTES and (
        not header or header.end() == header.endpos
    ):
        raise InputError(
            f"no CSV header ends within the first {_HEADER_BYTES} bytes of {path}"
        )
    if not header:
        return None
    parent_dir, name = path.split("/")[-2:]
    name = (
        unquote(parent_dir.removeprefix("file_name="))
        if parent_dir.startswith("file_name=")
        else name
    )
    return CsvFile(path, name, header[2] or "\n"), next(csv.reader([header[1]]))


def _schema_from_header(
    file_headers: Sequence[tuple[CsvFile, list[str]]],
) -> StructType:
    return build_string_schema(file_headers[0][1]) if file_headers else CSV_SCHEMA


def _validate_headers(
    file_headers: Iterable[tuple[CsvFile, list[str]]], schema: StructType
) -> Iterable[CsvFile]:
    for file, column_names in file_headers:
        if list(map(str.lower, column_names)) != list(map(str.lower, schema.names)):
            raise InputError(f"unexpected CSV header in {file.path}")
        yield file
