"""Pipeline that turns raw documents into packed training sequences using the `loanbook.llm` operators.

Each stage is materialized as Parquet in the cluster's shared directory and read back by the next, so losing
an executor only reruns tasks of the current stage. All stages but the last preserve the `documents` schema.

In every stage, null text is treated as empty, text is never truncated, extra columns pass through
regardless of name, and empty input produces empty output.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loanbook.llm.decontamination import drop_contaminated
from loanbook.llm.jaccard import drop_near_duplicates
from loanbook.llm.packing import pack_documents
from loanbook.llm.quality import keep_accepted, train_quality_model
from loanbook.llm.queries import PACKING_VOCABULARY
from loanbook.llm.secret_scan import redact_secrets
from loanbook.session import get_session
from loanbook.sources.scratch import materialize_with_cleanup
from loanbook.sources.tables import scan_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scored at least 0.5 by a classifier trained on `labels`, or all rows if there are no labels."""
    return keep_accepted(
        docs, train_quality_model(docs, scan_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest `doc_id` per near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a `benchmark` item, in any order."""
    return drop_contaminated(docs, scan_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets and update `n_chars` on redacted rows. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 token ids, each with its source `doc_ids`."""
    return pack_documents(docs, PACKING_VOCABULARY)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences.

    Each intermediate table is deleted once the next is materialized, so at most two exist at a time.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return scan_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(get_session(), arguments.data).write.parquet(arguments.output)
