"""Load the raw table: parse issue dates, filter to matured loans, sample them and add a load timestamp."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.errors import InputError
from loanbook.functions.calendar import subtract_years
from loanbook.functions.parsing import parse_month
from loanbook.functions.sql import literal
from loanbook.operators.sampling import sample_exact
from loanbook.plans.loans import MATURITY_YEARS
from loanbook.schema import CSV_SCHEMA, RAW_COLUMNS, require_columns
from loanbook.sources import folders
from loanbook.sources.csv_files import scan_csv
from loanbook.sources.scratch import temporary_table
from loanbook.sources.tables import Destination, publish_table, replace_table

logger = logging.getLogger(__name__)

SAMPLE_SIZE = 100_000
SEED = 42


@dataclass(frozen=True)
class LoadSettings:
    """Filtering, sampling and publishing settings for a raw table load.

    A `sample_size` of None or 0 keeps all matured loans. `loaded_at` is in UTC and defaults to the
    time of the load. `destination` defaults to the one in the session config, if any.
    `columns_from_header` accepts files with extra or reordered columns.
    """

    maturity_years: int = MATURITY_YEARS
    sample_size: int | None = SAMPLE_SIZE
    seed: int = SEED
    loaded_at: datetime | None = None
    destination: Destination | None = None
    columns_from_header: bool = False


def with_issue_date(raw: DataFrame) -> DataFrame:
    """Add the issue month as the date column `issue_date`, or null if it cannot be parsed."""
    return raw.withColumn("issue_date", F.expr(parse_month("issue_d")))


def with_loaded_at(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add `_loaded_at` with the same UTC timestamp for all rows."""
    loaded_at = loaded_at or datetime.now(UTC)
    loaded_at_utc = (
        loaded_at.astimezone(UTC).replace(tzinfo=None)
        if loaded_at.tzinfo
        else loaded_at
    )
    return df.selectExpr("*", f"{literal(loaded_at_utc)} AS _loaded_at")


def raw_loans(records: DataFrame, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Sample the matured records and add a load timestamp, leaving the source fields unchanged.

    Recent loans have not had time to default, so including them would understate default rates.
    """
    require_columns(records, RAW_COLUMNS, "the loan file")
    dated_records = with_issue_date(records)

    # A single aggregation by calendar month gives both the cutoff and the number of matured records.
    monthly_counts = {
        month: count
        for month, count in dated_records.groupBy("issue_date").count().collect()
        if month
    }
    if not monthly_counts:
        raise InputError("no record has a readable issue month")
    latest_month = max(monthly_counts)
    years = settings.maturity_years
    cutoff = (latest_month.year - years, latest_month.month)
    matured_count = sum(
        count
        for month, count in monthly_counts.items()
        if (month.year, month.month) <= cutoff
    )
    logger.info(
        "%d records were issued %d or more years before %s",
        matured_count,
        years,
        latest_month,
    )

    matured = dated_records.filter(
        f"issue_date <= {subtract_years(literal(latest_month), years)}"
    )
    sample = sample_exact(
        matured, settings.sample_size, settings.seed, records.columns, matured_count
    )
    return with_loaded_at(sample, settings.loaded_at)


def load_raw(
    spark: SparkSession,
    source: str,
    target: str,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Overwrite the raw table at `target` from the loan files at `source` and return the stored table.

    An invalid source raises before anything is overwritten. The published copy is read from the
    stored table, so both have the same rows and load timestamp.
    """
    destination = settings.destination or Destination.from_settings(spark)
    folders.require_disjoint_paths(
        spark, *filter(None, [source, target, destination and destination.location])
    )
    # Computing the cutoff takes a full scan before filtering. Materialize the records to parse the CSV only once.
    records = temporary_table(
        scan_csv(spark, source, None if settings.columns_from_header else CSV_SCHEMA)
    )
    raw_table = replace_table(raw_loans(records, settings), target)
    logger.info("The raw table at %s holds %d rows", target, raw_table.count())
    publish_table(raw_table, destination)
    return raw_table
