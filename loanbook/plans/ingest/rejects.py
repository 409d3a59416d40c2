"""Read malformed CSV files without data loss by accepting valid records and quarantining the rest."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanbook.functions.sql import case_when, named
from loanbook.running import run_concurrently
from loanbook.schema import CSV_SCHEMA
from loanbook.sources import folders
from loanbook.sources.csv_files import (
    field_count,
    list_files,
    scan_records,
    split_fields,
)
from loanbook.sources.tables import replace_table


def quarantine_records(
    spark: SparkSession,
    source: str,
    output_dir: str,
    schema: StructType | None = CSV_SCHEMA,
) -> dict[str, DataFrame]:
    """Validate the files at `source`, overwrite three tables in `output_dir` and return them by name.

    `accepted_records` has the parsed valid records. `rejected_records` has the raw text of malformed records,
    with their starting `line_no`, `field_count` and `reason`. `record_counts` counts both by file.
    """
    folders.require_disjoint_paths(spark, source, output_dir)
    records, schema = scan_records(spark, list_files(spark, source), schema)
    reasons = [
        ("field_count IS NULL", "'broken_quoting'"),
        (f"field_count < {len(schema)}", "'too_few_fields'"),
        (f"field_count > {len(schema)}", "'too_many_fields'"),
    ]
    with_field_count = records.select(
        "file_name",
        "line_no",
        "record_text",
        *named(field_count=field_count("record_text")),
    )
    is_valid = f"field_count <=> {len(schema)}"
    tables = {
        "accepted_records": split_fields(
            with_field_count.filter(is_valid), schema, "file_name", "line_no"
        ),
        "rejected_records": with_field_count.filter(f"NOT {is_valid}").select(
            "*", *named(reason=case_when(reasons))
        ),
    }
    written_tables = run_concurrently(
        spark,
        {
            name: partial(replace_table, df, folders.child(output_dir, name))
            for name, df in tables.items()
        },
    )
    accepted = written_tables["accepted_records"].selectExpr(
        "file_name", "string(NULL) AS reason"
    )
    by_file = accepted.union(
        written_tables["rejected_records"].select("file_name", "reason")
    ).groupBy("file_name")
    counts = by_file.agg(
        *named(
            accepted_count="count_if(reason IS NULL)", rejected_count="count(reason)"
        )
    )
    return {
        **written_tables,
        "record_counts": replace_table(
            counts, folders.child(output_dir, "record_counts")
        ),
    }
