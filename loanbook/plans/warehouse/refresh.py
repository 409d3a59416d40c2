"""End-to-end pipeline from loan files to a validated star schema."""

from functools import partial

from pyspark.sql import DataFrame

from loanbook.plans.ingest.load import LoadSettings, load_raw
from loanbook.plans.warehouse.build import build
from loanbook.plans.warehouse.store import RAW_TABLE, Warehouse
from loanbook.plans.warehouse.validate import validate
from loanbook.running import with_retries

RETRIES = 2
RETRY_DELAY_SECONDS = 300


def refresh(
    warehouse: Warehouse,
    source: str,
    settings: LoadSettings = LoadSettings(),
    full_refresh: bool = False,
    retries: int = RETRIES,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Load the files at `source`, build and validate the warehouse, and return the data quality report.

    Each step reads the previous step's stored output and is idempotent, so a failed step is
    retried and an interrupted run can be restarted. Failed checks are reported rather than
    raised, and do not roll back the tables.
    """
    run_step = partial(with_retries, retries=retries, delay_seconds=retry_delay_seconds)
    raw_df = run_step(
        "Load",
        lambda: load_raw(warehouse.spark, source, warehouse.path(RAW_TABLE), settings),
    )
    run_step("Build", lambda: build(warehouse, raw_df, full_refresh))
    return run_step("Validation", lambda: validate(warehouse))
