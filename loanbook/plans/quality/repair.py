"""Migrate a star schema with duplicate and missing keys to one with one-to-one joins."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from loanbook.functions.hashing import surrogate_key
from loanbook.functions.sql import case_when, named
from loanbook.operators.checks import Relationship, Unique, build_quality_report
from loanbook.operators.joins import join_lookup
from loanbook.operators.ordered import number_rows
from loanbook.running import run_concurrently
from loanbook.sources import folders
from loanbook.sources.scratch import temporary_table
from loanbook.sources.tables import replace_table

FACT, REPORT = "facts", "check_report"


def repair_star(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the repaired tables in `output_dir` and return them by name. No fact row is dropped or duplicated.

    Each dimension has its primary key as the first column and joins to the fact table on `loan_id`. Every
    fact row gets a new `loan_id` and one row per dimension, with the source row count in `legacy_rows`.
    An attribute is null unless those source rows have exactly one distinct non-null value.
    `quarantined_<dimension>` holds orphaned or conflicting legacy rows, and `check_report` holds the
    results of the key checks on the written tables.
    """
    keys = {name: table.columns[0] for name, table in dimensions.items()}
    attributes = {
        name: table.drop(keys[name], "loan_id").columns
        for name, table in dimensions.items()
    }
    measures = fact.drop("loan_id", *keys.values()).columns

    lookup = fact.select("loan_id").distinct()
    for name, table in dimensions.items():
        lookup = lookup.join(
            _deduplicate_dimension(table, name, attributes[name]), "loan_id", "left"
        )
    lookup = temporary_table(lookup)
    numbered = number_rows(
        fact.select("loan_id", *measures), ["loan_id"], measures, "copy_no"
    )
    loans = join_lookup(
        temporary_table(numbered), lookup, ["loan_id"]
    ).withColumnRenamed("loan_id", "legacy_loan_id")
    loans = temporary_table(
        loans.select("*", *named(loan_id=surrogate_key("legacy_loan_id", "copy_no")))
    )
    loans = loans.select(
        "*", *named(**dict.fromkeys(keys.values(), surrogate_key("loan_id")))
    )

    tables = {
        FACT: loans.select("loan_id", "legacy_loan_id", *keys.values(), *measures)
    }
    checks = [Unique(f"unique_{FACT}_loan_id", FACT, "loan_id")]
    for name, key in keys.items():
        tables[name] = loans.selectExpr(
            key,
            "loan_id",
            f"coalesce({name}_rows, 0) AS legacy_rows",
            *attributes[name],
        )
        flagged = join_lookup(
            dimensions[name],
            lookup.selectExpr("loan_id", f"{name}_disagree AS disagree"),
            ["loan_id"],
        )
        reason = case_when(
            [("disagree IS NULL", "'no_fact_row'"), ("disagree", "'disagreement'")]
        )
        flagged = flagged.select(*dimensions[name].columns, *named(reason=reason))
        tables[f"quarantined_{name}"] = flagged.filter("reason IS NOT NULL")
        checks.append(Unique(f"unique_{name}_{key}", name, key))
        checks.append(Relationship(f"relationships_{key}", FACT, key, name, key))

    write_tasks = {
        name: partial(replace_table, df, folders.child(output_dir, name))
        for name, df in tables.items()
    }
    written = run_concurrently(fact.sparkSession, write_tasks)
    return {
        **written,
        REPORT: replace_table(
            build_quality_report(written, checks), folders.child(output_dir, REPORT)
        ),
    }


def _deduplicate_dimension(
    dimension: DataFrame, name: str, attributes: list[str]
) -> DataFrame:
    attribute_exprs = {
        column: f"if(min({column}) = max({column}), min({column}), NULL)"
        for column in attributes
    }
    has_conflict = " OR ".join(
        f"min({column}) IS DISTINCT FROM max({column})" for column in attributes
    )
    audit_exprs = {f"{name}_rows": "count(*)", f"{name}_disagree": has_conflict}
    return dimension.groupBy("loan_id").agg(*named(**audit_exprs, **attribute_exprs))
