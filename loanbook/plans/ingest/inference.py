"""Infer column types from the first rows of a file, apply them, and count the values lost in casting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.parsing import NUMERAL, matches
from loanbook.functions.sql import case_when, literal, named, quoted
from loanbook.operators.sampling import take_smallest_rows
from loanbook.sources.csv_files import scan_csv, scan_csv_head

INFERENCE_ROWS = 100_000

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
_TYPES = ("bigint", "double", "string")
_NULL, _BIGINT, _DOUBLE, _STRING = range(4)
_PATTERNS = {"bigint": "[+-]?+[0-9]{1,18}+", "double": NUMERAL}


def scan_typed_csv(
    spark: SparkSession, path: str, inference_rows: int = INFERENCE_ROWS
) -> DataFrame:
    """Read CSV files with column names from the header and types inferred from the first `inference_rows` records."""
    head = scan_csv_head(spark, path, inference_rows, schema=None)
    return cast_to_inferred_types(
        scan_csv(spark, path, head.schema), infer_types(head, head.columns, "true")
    )


def find_head_boundary(
    records: DataFrame, order_column: str, n: int = INFERENCE_ROWS
) -> int | None:
    """Return the maximum `order_column` value among the first `n` records. The column must be unique."""
    return (
        take_smallest_rows(records.select(order_column), n, order_column)
        .selectExpr(f"max({quoted(order_column)})")
        .first()[0]
    )


def infer_types(
    records: DataFrame, columns: Sequence[str], head_condition: str
) -> DataFrame:
    """Infer the narrowest type for each string column from the rows matching `head_condition`.

    `lost_cells` counts the values across all of `records` that would become null when cast to that type.
    """
    type_rank = case_when(
        [
            ("cell IS NULL", str(_NULL)),
            (matches("cell", _PATTERNS["bigint"]), str(_BIGINT)),
            (matches("cell", _PATTERNS["double"]), str(_DOUBLE)),
        ],
        str(_STRING),
    )
    cells = records.selectExpr(
        f"{head_condition} AS in_head",
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (place, cell)",
    )
    counts = (
        cells.selectExpr("place", "in_head", f"{type_rank} AS width")
        .groupBy("place", "in_head", "width")
        .count()
    )
    column_indexes = records.sparkSession.range(0, len(columns), numPartitions=1)
    counts = counts.union(
        column_indexes.selectExpr("int(id)", "false", str(_NULL), "0L")
    )

    column_stats = counts.groupBy("place").agg(
        *named(
            inferred=f"coalesce(max(width) FILTER (WHERE in_head AND width > {_NULL}), {_STRING})",
            row_count="sum(count)",
            null_cells=f"sum(if(width = {_NULL}, count, 0))",
            beyond_bigint=f"sum(if(width > {_BIGINT}, count, 0))",
            beyond_double=f"sum(if(width > {_DOUBLE}, count, 0))",
        )
    )
    return column_stats.selectExpr(
        f"elt(place + 1, {', '.join(map(literal, columns))}) AS column_name",
        "place + 1 AS column_no",
        f"elt(inferred, {', '.join(map(literal, _TYPES))}) AS inferred_type",
        "row_count",
        "null_cells",
        "element_at(array(beyond_bigint, beyond_double, 0L), inferred) AS lost_cells",
    )


def cast_to_inferred_types(records: DataFrame, inferred_types: DataFrame) -> DataFrame:
    """Cast `records` to the types returned by `infer_types`. Invalid or non-finite values become null."""

    def build_cast_expr(name: str, data_type: str) -> str:
        is_finite = f"abs(try_cast({name} AS DOUBLE)) < double('inf')"
        return f"CAST(if({matches(name, _PATTERNS[data_type])} AND {is_finite}, {name}, NULL) AS {data_type})"

    column_types = inferred_types.select("column_name", "inferred_type").collect()
    return records.withColumns(
        {
            name: F.expr(build_cast_expr(quoted(name), dtype))
            for name, dtype in column_types
            if dtype in _PATTERNS
        }
    )
