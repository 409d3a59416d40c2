"""Dashboard tables: portfolio overview, risk segmentation, and loss and return."""

from functools import partial

from pyspark.sql import DataFrame

from loanbook.plans.reports import defaults, losses, portfolio
from loanbook.plans.reports.ledger import with_measures, aggregate_measures
from loanbook.plans.warehouse.build import read_star
from loanbook.plans.warehouse.store import Warehouse
from loanbook.running import run_concurrently
from loanbook.sources import folders
from loanbook.sources.scratch import checkpoint
from loanbook.sources.tables import replace_table

DASHBOARD_TABLES = {
    "portfolio_overview": portfolio.overview,
    "issuance_trend": portfolio.issuance_trend,
    "default_rate_by_grade": partial(defaults.default_rates, by=["grade"]),
    "default_rate_by_sub_grade": partial(
        defaults.default_rates, by=["grade", "sub_grade"]
    ),
    "default_rate_by_dti": partial(defaults.default_rates, by=["dti_bucket"]),
    "loss_and_return_by_grade": losses.loss_and_return,
}


def publish_dashboard(
    warehouse: Warehouse, folder: str | None = None
) -> dict[str, DataFrame]:
    """Rebuild all dashboard tables from the stored star schema, and return them keyed by name.

    The fact table is scanned and joined once, then pre-aggregated by month and credit profile for all tables.
    """
    folder = folder or warehouse.path("dashboard")
    loans = with_measures(read_star(warehouse, "dim_credit_profile"))
    summary = checkpoint(
        aggregate_measures(loans, "issue_date", "grade", "sub_grade", "dti_bucket")
    )

    def publish_table(name: str) -> DataFrame:
        return replace_table(
            DASHBOARD_TABLES[name](summary), folders.child(folder, name)
        )

    return run_concurrently(
        warehouse.spark,
        {name: partial(publish_table, name) for name in DASHBOARD_TABLES},
    )
