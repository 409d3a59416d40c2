"""Streaming ingestion of loan files."""

from pyspark.sql import DataFrame

from loanbook.functions.parsing import number
from loanbook.functions.sql import named
from loanbook.plans.ingest.load import with_issue_date
from loanbook.schema import CSV_COLUMNS
from loanbook.sources import folders
from loanbook.sources.batches import BatchedTable
from loanbook.sources.csv_files import scan_records, split_fields
from loanbook.streaming.runner import StreamJob, computed

_RECORD_SCHEMA = ", ".join(f"{name} string" for name in ("file_name", *CSV_COLUMNS))


def ingest_files(file_stream: DataFrame, folder: str) -> StreamJob:
    """Load files from `stream_file_paths` into `raw_loans`, routing records with no issue month to `rejected_records`.

    Each micro-batch uses the batch CSV reader, so large files are read in parallel with the same parsing
    rules. The job's result is a per-file summary computed from the two tables.
    """
    spark = file_stream.sparkSession
    loaded = BatchedTable(
        spark, folders.child(folder, "raw_loans"), f"{_RECORD_SCHEMA}, issue_date date"
    )
    rejected = BatchedTable(
        spark, folders.child(folder, "rejected_records"), _RECORD_SCHEMA
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        # Safe to collect: the stream limits the number of files per micro-batch.
        paths = sorted(row.path for row in files.collect())
        records = with_issue_date(
            split_fields(*scan_records(spark, paths), "file_name")
        )
        with computed(records):
            rejected.append(records.filter("issue_date IS NULL"), batch_id)
            loaded.append(records.filter("issue_date IS NOT NULL"), batch_id)

    def summarize_by_file() -> DataFrame:
        all_records = loaded.read().unionByName(
            rejected.read().select("file_name"), allowMissingColumns=True
        )
        return all_records.groupBy("file_name").agg(
            *named(
                loaded_count="count(issue_date)",
                rejected_count="count_if(issue_date IS NULL)",
                funded_volume=f"coalesce(sum({number('funded_amnt')}), 0)",
                latest_issue="max(issue_date)",
            )
        )

    return StreamJob(folder, file_stream, loaded, process_batch, summarize_by_file)
