"""Split CSV files into records, using the same rules for any file size.

A record is well formed if each field either contains no quotes or line breaks, or is fully quoted with
inner quotes doubled. A line that does not start a well-formed record becomes a single malformed record,
and parsing resumes on the next line. A stray quote therefore corrupts only one record.

Spark reads the files as lines, one block (input split) per task. A task cannot tell whether its block
starts inside quotes, so a first pass summarizes both cases, which lets the driver resolve every block's
state. Records are then assembled within each block. Only those that span a block boundary are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.parsing import matches
from loanbook.functions.sql import case_when, named
from loanbook.shipping import map_batches
from loanbook.sources import folders
from loanbook.sources.tables import create_small_df

_QUOTE = """'"'"""
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\n]*+)'
WELL_FORMED_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
QUOTED_FIELD = f'"{_QUOTED_CONTENT}"'

# Bit flags for whether a line can open a multiline record, close one, both or neither. All four cases are
# events that resolve a pending open quote. A line that could be in the middle of a record is not an event.
_OPENS, _CLOSES, _EVENT = 1, 2, 4
_MULTILINE_START = f'(?:{_FIELD},)*+"{_QUOTED_CONTENT}'
_MULTILINE_END = rf'{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?'
_MULTILINE_MIDDLE = f'{_QUOTED_CONTENT}(?:",{_MULTILINE_START})?'

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_BLOCK_OUTCOME_TYPE = (
    "struct<is_open: boolean, records: bigint, records_after_opening: bigint>"
)
_BLOCK_SUMMARY_SCHEMA = f"block bigint, file string, start bigint, lines bigint, closes boolean, outcomes array<{_BLOCK_OUTCOME_TYPE}>"
RECORD_SCHEMA = "file_name string, line_no bigint, row_no bigint, record_text string"


class CsvFile(NamedTuple):
    """A CSV file's path, display name and line separator."""

    path: str
    name: str
    line_end: str


class _Block(NamedTuple):
    file: CsvFile
    rows_before_file: int
    first_line: int = 1
    records_before: int = 0
    starts_inside: bool = False
    ends_inside: bool = False


def split_records(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Split `files` into `RECORD_SCHEMA` rows, skipping headers and empty records.

    `line_no` is the record's first line in its file, and `row_no` is its position across all files. Both are 1-based.
    """
    if not files:
        return create_small_df(spark, [], RECORD_SCHEMA)
    # Both passes must see the same blocks, even if the number of executors changes in between.
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    lines = _read_lines(spark, files)
    # Safe to collect: one row per input split, and Spark already keeps a list of the splits.
    summaries = map_batches(
        lines.drop("line"), _summarize_blocks, _BLOCK_SUMMARY_SCHEMA
    ).collect()
    blocks = dict(_resolve_block_states(files, summaries))
    assemble_fn = partial(_assemble_blocks, spark.sparkContext.broadcast(blocks))

    def assemble(df: DataFrame) -> DataFrame:
        return map_batches(
            df.drop("file", "start"), assemble_fn, f"{RECORD_SCHEMA}, is_piece boolean"
        )

    records = assemble(lines).filter("NOT is_piece").drop("is_piece")
    if boundary_blocks := [
        (block_id,)
        for block_id, block in blocks.items()
        if block.starts_inside or block.ends_inside
    ]:
        boundary_lines = lines.join(
            F.broadcast(create_small_df(spark, boundary_blocks, "block bigint")),
            "block",
            "left_semi",
        )
        concat_expr = "array_join(sort_array(collect_list(struct(line_no, record_text))).record_text, '')"
        fragments = (
            assemble(boundary_lines).filter("is_piece").groupBy("file_name", "row_no")
        )
        records = records.unionByName(
            fragments.agg(*named(line_no="min(line_no)", record_text=concat_expr))
        )
    return _strip_line_endings(records)


def read_first_records(
    spark: SparkSession, files: Iterable[CsvFile], n: int
) -> DataFrame:
    """Return the first `n` rows of `split_records`, reading and collecting only the lines needed to find them."""
    collected: list[pa.RecordBatch] = []
    for file in files:
        row_offset = sum(map(len, collected))
        lines = _read_lines(spark, [file]).select("kind", "is_filled", "line")
        line_limit = n - row_offset + n // 10 + 2
        while True:
            rows = lines.take(line_limit)
            batch = pa.record_batch(
                list(map(list, zip(*rows, strict=True))), lines.columns
            )
            records = list(
                _assemble_records(
                    _Block(file, row_offset),
                    [batch],
                    is_complete=len(rows) < line_limit,
                )
            )
            if len(rows) < line_limit or row_offset + sum(map(len, records)) >= n:
                break
            line_limit *= 2
        collected += records
        if sum(map(len, collected)) >= n:
            break
    if not collected:
        return create_small_df(spark, [], RECORD_SCHEMA)
    return _strip_line_endings(
        spark.createDataFrame(pa.Table.from_batches(collected)[:n]).drop("is_piece")
    )


def _read_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    def read_text(line_end: str) -> DataFrame:
        paths = [
            folders.escape_glob(file.path)
            for file in files
            if file.line_end == line_end
        ]
        metadata_exprs = (
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
        )
        block_expr = "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length) AS block"
        return spark.read.text(paths, lineSep=line_end).selectExpr(
            *metadata_exprs, block_expr, "value AS line"
        )

    event_expr = f"{_EVENT} + if({matches('line', _MULTILINE_START)}, {_OPENS}, 0) + if({matches('line', _MULTILINE_END)}, {_CLOSES}, 0)"
    kind_expr = case_when(
        [
            (
                f"NOT contains(line, {_QUOTE}) OR {matches('line', _MULTILINE_MIDDLE)}",
                "0",
            )
        ],
        event_expr,
    )
    lines = reduce(
        DataFrame.union, map(read_text, sorted({file.line_end for file in files}))
    )
    return lines.selectExpr(
        "*", f"tinyint({kind_expr}) AS kind", r"line NOT IN ('', '\r') AS is_filled"
    )


def _strip_line_endings(records: DataFrame) -> DataFrame:
    trimmed = r"if(endswith(record_text, '\r'), left(record_text, length(record_text) - 1), record_text)"
    return records.withColumn("record_text", F.expr(trimmed))


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1
        return (
            batch[start:stop]
            for start, stop in pairwise([0, *boundaries, len(batch)])
            if stop > start
        )

    return groupby(
        chain.from_iterable(map(split_batch, batches)),
        lambda batch: batch["block"][0].as_py(),
    )


def _find_continuation_lines(
    kinds: np.ndarray, in_quotes: bool
) -> tuple[np.ndarray, int | None]:
    """Return a mask of continuation lines and the index of the line whose quote is still open, if any.

    The index is -1 if the quote was opened before these lines.
    """
    is_continuation = np.zeros(len(kinds), bool)
    open_idx = -1 if in_quotes else None
    for idx, kind in zip(
        np.flatnonzero(kinds).tolist(), kinds[kinds > 0].tolist(), strict=True
    ):
        if open_idx is not None and kind & _CLOSES:
            is_continuation[open_idx + 1 : idx + 1], open_idx = True, None
        else:
            open_idx = idx if kind & _OPENS else None
    return is_continuation, open_idx


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summarize each block: whether its first event closes a quote, and its outcome for both initial quote states."""
    for _, block_batches in _group_by_block(batches):
        first = next(block_batches)
        columns = [
            (np.array(batch["kind"]), np.array(batch["is_filled"]))
            for batch in chain([first], block_batches)
        ]
        kinds, non_empty = map(np.concatenate, zip(*columns, strict=True))
        outcomes = []
        for in_quotes in (False, True):
            is_continuation, open_idx = _find_continuation_lines(kinds, in_quotes)
            trailing_count = 0 if open_idx is None else non_empty[open_idx + 1 :].sum()
            outcomes.append(
                {
                    "is_open": open_idx is not None,
                    "records": (non_empty & ~is_continuation).sum(),
                    "records_after_opening": trailing_count,
                }
            )
        closes_quote = pa.array(
            [bool(kinds[kinds > 0][0] & _CLOSES) if kinds.any() else None], pa.bool_()
        )
        metadata = {name: first[name][:1] for name in ("block", "file", "start")}
        yield pa.record_batch(
            {
                **metadata,
                "lines": [len(kinds)],
                "closes": closes_quote,
                "outcomes": [outcomes],
            }
        )


def _resolve_block_states(
    files: Sequence[CsvFile], summaries: Sequence[Row]
) -> Iterator[tuple[int, _Block]]:
    summaries_by_file = defaultdict(list)
    for summary in sorted(summaries, key=lambda summary: summary.start):
        summaries_by_file[folders.normalize_uri(unquote(summary.file))].append(summary)
    row_offset = 0
    for file in files:
        file_summaries = summaries_by_file[folders.normalize_uri(file.path)]
        is_closed_later = [False]
        for summary in reversed(file_summaries[1:]):
            is_closed_later.append(
                is_closed_later[-1] if summary.closes is None else summary.closes
            )
        line_no, record_count, in_quotes = 1, 0, False
        for summary, is_closed in zip(
            file_summaries, reversed(is_closed_later), strict=True
        ):
            outcome = summary.outcomes[in_quotes]
            block = _Block(
                file,
                row_offset,
                line_no,
                record_count,
                in_quotes,
                outcome.is_open and is_closed,
            )
            yield summary.block, block
            line_no = line_no + summary.lines
            in_quotes = block.ends_inside
            record_count += outcome.records - in_quotes * outcome.records_after_opening
        row_offset += record_count - 1


def _assemble_blocks(
    blocks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, block_batches in _group_by_block(batches):
        yield from _assemble_records(blocks.value[block_id], block_batches)


def _assemble_records(
    block: _Block, batches: Iterable[pa.RecordBatch], is_complete: bool = True
) -> Iterator[pa.RecordBatch]:
    """Yield a block's records and fragments of those spanning its boundaries, buffering lines after an open quote."""
    in_quotes = block.starts_inside
    line_no = block.first_line
    record_count = block.records_before
    buffered = []
    for batch in chain(batches, [None] * is_complete):
        is_end = batch is None
        lines = pa.concat_batches(buffered if is_end else [*buffered, batch])
        is_continuation, open_idx = _find_continuation_lines(
            np.array(lines["kind"]), in_quotes
        )
        stop = len(lines) if is_end or open_idx is None else max(open_idx, 0)
        buffered = [lines[stop:]]
        if not stop:
            continue
        texts = lines["line"][:stop]
        spans_next_block = is_end and block.ends_inside
        if spans_next_block:
            # Append an empty line so the fragment keeps its trailing line break.
            is_continuation[open_idx + 1 :], texts = True, pa.concat_arrays(
                [texts, pa.array([""], texts.type)]
            )
        starts = np.append(0, np.flatnonzero(~is_continuation[1:stop]) + 1)
        is_new = ~is_continuation[starts] & np.array(lines["is_filled"])[starts]
        is_fragment = (
            is_continuation[starts] | (starts == starts[-1]) & spans_next_block
        )
        record_no = record_count + np.cumsum(is_new) - 1
        grouped = pa.ListArray.from_arrays(np.append(starts, len(texts)), texts)
        columns = {
            "file_name": pa.repeat(block.file.name, len(starts)),
            "line_no": line_no + starts,
            "row_no": block.rows_before_file + record_no,
            "record_text": pc.binary_join(
                grouped, pa.scalar(block.file.line_end, texts.type)
            ),
            "is_piece": is_fragment,
        }
        yield pa.record_batch(columns).filter((is_new | is_fragment) & (record_no > 0))
        in_quotes = False
        line_no = line_no + stop
        record_count = record_count + is_new.sum()
