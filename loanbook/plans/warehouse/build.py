"""Build the star schema from a raw table, and read the fact table joined to its dimensions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.plans.warehouse import models
from loanbook.plans.warehouse.facts import extend_fact, with_issue_year
from loanbook.plans.warehouse.store import FACT_TABLE, STAGED_TABLE, Warehouse
from loanbook.running import run_concurrently


def build(warehouse: Warehouse, raw: DataFrame, full_refresh: bool = False) -> None:
    """Rebuild the staging and dimension tables from `raw`, and create or incrementally load the fact table.

    Only later issue months are appended to an existing fact table, unless `full_refresh` rebuilds it.
    Staging is materialized first, so loans are parsed and ranked once and all tables use the same IDs.
    The build can be interrupted at any point and safely rerun.
    """
    staged = models.stg_loans(raw, count_first=True)
    warehouse.create_database()
    staged = warehouse.materialize_table(STAGED_TABLE, staged)

    dimensions = {model.name: model(staged) for model in models.LOAN_DIMENSIONS}
    dimensions["dim_date"] = models.dim_date(staged)
    tasks = {
        name: partial(warehouse.materialize_table, name, df)
        for name, df in dimensions.items()
    }
    tasks[FACT_TABLE] = partial(
        _store_fact, warehouse, models.fct_loans(staged), full_refresh
    )
    tasks["views"] = partial(_define_views, warehouse)
    run_concurrently(warehouse.spark, tasks)


def read_star(warehouse: Warehouse, *dimensions: str) -> DataFrame:
    """Read the fact table and left join the given dimensions. Unmatched loans have null dimension columns."""
    loans = warehouse.read(FACT_TABLE)
    for name in dimensions:
        if name == "dim_date":
            # Small enough to broadcast: at most one row per calendar month.
            loans = loans.join(
                F.broadcast(warehouse.read(name)),
                F.expr("issue_date = date_day"),
                "left",
            )
        else:
            # Each surrogate key is a hash of the unique `loan_id`, so join on `loan_id` to shuffle the fact only once.
            loans = loans.join(
                warehouse.read(name).drop(models.DIMENSION_KEYS[name]),
                "loan_id",
                "left",
            )
    return loans


def _store_fact(warehouse: Warehouse, facts: DataFrame, full_refresh: bool) -> None:
    if full_refresh:
        warehouse.fact.replace(with_issue_year(facts))
    else:
        extend_fact(warehouse.fact, facts)
    warehouse.register_fact()


def _define_views(warehouse: Warehouse) -> None:
    for model in (models.STAGING, *models.INTERMEDIATE_MODELS):
        warehouse.materialize_view(model.name, model.expressions, STAGED_TABLE)
