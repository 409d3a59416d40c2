"""Profile loan CSV files before ingestion."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.sql import literal, named_struct, explode_structs
from loanbook.operators.profiling import null_profile
from loanbook.plans.ingest.inference import INFERENCE_ROWS, infer_types
from loanbook.plans.loans import get_staging_exprs
from loanbook.plans.profiling.audits import rate_histogram, summarize_interest_rates
from loanbook.schema import require_columns
from loanbook.sources.csv_files import scan_csv, scan_csv_head
from loanbook.sources.scratch import temporary_table

COUNTED_COLUMNS = ("loan_status", "emp_length")


def profile_files(
    spark: SparkSession, source: str, limit: int | None = None
) -> dict[str, DataFrame]:
    """Profile the files at `source` and return the `report` and the inferred `column_types`.

    The report has a `value` for each `section`, `item` and `statistic`, covering shape, nulls, status and
    employment length counts, and the interest rate distribution. `limit` caps the number of records read.
    """
    if limit is None:
        # Materialize the parsed CSV once, so each section reads only the columns it needs.
        numbered_records = temporary_table(
            scan_csv(spark, source, schema=None, numbered=True)
        )
    else:
        numbered_records = temporary_table(
            scan_csv_head(spark, source, limit, schema=None, numbered=True)
        )
    records = numbered_records.drop("row_no")
    require_columns(records, (*COUNTED_COLUMNS, "grade", "int_rate"), "the loan file")
    rates = records.selectExpr(*get_staging_exprs("grade", "interest_rate"))
    sections = {
        "shape": records.selectExpr(
            "NULL AS item", "count(*) AS rows", f"{len(records.columns)} AS columns"
        ),
        "nulls": null_profile(records).select("column_name", "null_pct"),
        **{name: records.groupBy(name).count() for name in COUNTED_COLUMNS},
        "rate_histogram": rate_histogram(rates),
        "rate_by_grade": summarize_interest_rates(rates),
    }
    return {
        "report": reduce(
            DataFrame.union,
            (_to_report_section(name, table) for name, table in sections.items()),
        ),
        "column_types": infer_types(
            numbered_records, records.columns, f"row_no <= {INFERENCE_ROWS}"
        ),
    }


def _to_report_section(name: str, table: DataFrame) -> DataFrame:
    item_column, *statistics = table.columns
    unpivot_expr = explode_structs(
        named_struct(statistic=literal(statistic), value=f"double({statistic})")
        for statistic in statistics
    )
    return table.selectExpr(
        f"{literal(name)} AS section", f"string({item_column}) AS item", unpivot_expr
    )
