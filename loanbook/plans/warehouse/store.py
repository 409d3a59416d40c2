"""Warehouse storage: a directory of Parquet tables and the catalog database that exposes them to SQL."""

import atexit
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from loanbook.errors import InputError
from loanbook.functions.sql import literal, is_in, quoted
from loanbook.plans.warehouse.facts import open_append_only_fact
from loanbook.plans.warehouse.models import LOAN_DIMENSIONS, STAGING, fct_loans
from loanbook.sources import folders, scratch
from loanbook.sources.batches import BatchedTable
from loanbook.sources.tables import get_parquet_codec

RAW_TABLE = "raw_loans"
STAGED_TABLE = "staged_loans"
FACT_TABLE = "fct_loans"

_FACT_FILES = "fct_loans_files"
_SCHEMAS = {
    STAGED_TABLE: STAGING.schema,
    **{model.name: model.schema for model in LOAN_DIMENSIONS},
}


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`. Jobs read them by path, so no persistent catalog is required."""

    spark: SparkSession
    root: str
    database: str = "loanbook"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse with its own database. Both are removed when the application exits."""
        warehouse = cls(
            spark,
            scratch.create_scratch_dir(spark, "warehouse"),
            f"loanbook_{uuid.uuid4().hex}",
        )

        @atexit.register
        def drop_database() -> None:
            active_session = SparkSession.getActiveSession()
            if active_session and active_session.sparkContext is spark.sparkContext:
                spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database} CASCADE")

        return warehouse

    @property
    def fact(self) -> BatchedTable:
        """The stored fact table."""
        return open_append_only_fact(self.spark, self.path(FACT_TABLE))

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root, such as a table directory."""
        return folders.child(self._location, *parts)

    @cached_property
    def _location(self) -> str:
        return folders.qualify_path(self.spark, self.root)

    def sql_name(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quoted(self.database)}.{quoted(table)}"

    def read(self, table: str) -> DataFrame:
        """Read a stored table. Raise `InputError` if no write to it has completed."""
        if table == FACT_TABLE:
            if batches := self.fact.batches():
                return self.fact.read(batches)
        elif folders.exists(self.spark, self.path(table, "*.parquet")):
            return self.spark.read.load(
                self.path(table), "parquet", _SCHEMAS.get(table)
            )
        raise InputError(f"the warehouse at {self.root} has no table {table}")

    def create_database(self) -> None:
        """Create the catalog database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {literal(self.path())}"
        )

    def materialize_table(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a catalog table with `df` and return the written table."""
        writer = df.write.option("compression", get_parquet_codec(self.spark))
        writer.saveAsTable(
            self.sql_name(table), "parquet", "overwrite", path=self.path(table)
        )
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def materialize_view(
        self, view: str, expressions: Sequence[str], table: str, where: str = "true"
    ) -> None:
        """Create or replace a view that selects `expressions` from a catalog table."""
        query = (
            f"SELECT {', '.join(expressions)} FROM {self.sql_name(table)} WHERE {where}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(view)} AS {query}")

    def register_fact(self) -> None:
        """Register the fact table in the catalog as a view over only the currently committed batches."""
        fact = self.fact
        table_name = self.sql_name(_FACT_FILES)
        self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({fact.schema}, batch bigint) USING parquet "
            f"PARTITIONED BY (batch, {', '.join(fact.partition_by)}) LOCATION {literal(fact.path)}"
        )
        self.spark.catalog.recoverPartitions(table_name)
        self.materialize_view(
            FACT_TABLE, fct_loans.columns, _FACT_FILES, is_in("batch", fact.batches())
        )
