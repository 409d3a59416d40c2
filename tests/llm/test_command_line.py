"""Each job of the command line on the smallest sample tables."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from loanbook.llm.__main__ import main
from loanbook.running import run_concurrently
from tests.llm.corpus import collect_by_key, documents

TOKENIZER_ARGS = "--tokenizer byte_bpe_50k.json --end-id 0 --by-words"
# Each job's input table and options.
JOBS = {
    "extract": ("pages", ""),
    "identify": ("documents", "--examples {}/documents.parquet"),
    "score": ("documents", "--labels {}/labels.parquet"),
    "deduplicate": ("documents", ""),
    "decontaminate": ("documents", "--benchmark {}/benchmark.parquet"),
    "chats": ("conversations", ""),
    "neighbours": ("embeddings", "--queries {}/embeddings.parquet --top 2 --skip-own"),
    "pack": ("documents", f"{TOKENIZER_ARGS} --capacity 512"),
    "tokenize": ("documents", TOKENIZER_ARGS),
}


def test_jobs_write_expected_output(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"

    def run_job(job, table, options):
        main(
            [
                job,
                f"{data_dir}/{table}.parquet",
                str(tmp_path / job),
                *(arg.format(data_dir) for arg in options.split()),
            ]
        )
        return pq.read_table(
            tmp_path / job / ("manifest" if job == "tokenize" else "")
        ).to_pydict()

    outputs = run_concurrently(
        spark,
        {job: partial(run_job, job, *arguments) for job, arguments in JOBS.items()},
    )
    doc_ids = set(pq.read_table(data_dir / "documents.parquet")["doc_id"].to_pylist())
    assert all(set(outputs[job]["doc_id"]) == doc_ids for job in ("identify", "score"))
    assert all(
        set() < set(outputs[job]["doc_id"]) < doc_ids
        for job in ("deduplicate", "decontaminate")
    )
    assert all(outputs["extract"]["text"]) and "html" not in outputs["extract"]
    assert all(text.startswith("<|im_start|>") for text in outputs["chats"]["text"])
    assert set(outputs["neighbours"]["rank"]) == {1, 2}
    assert set(map(len, outputs["pack"]["input_ids"])) == {512}
    assert sum(outputs["pack"]["n_tokens"]) == sum(outputs["tokenize"]["n_tokens"])


def test_redact_job_masks_password(spark, tmp_path):
    # The password is a dummy test value.
    input_path = str(tmp_path / "source")
    output_path = str(tmp_path / "output")
    documents(spark, ["use password=not-real here", "nothing"]).write.parquet(
        input_path
    )
    main(["redact", input_path, output_path])
    assert collect_by_key(spark.read.parquet(output_path)) == {
        0: (0, "use [REDACTED] here"),
        1: (1, "nothing"),
    }


def test_rejects_existing_output_or_missing_input(spark, data_root, tmp_path):
    for paths in (
        [data_root / "sf0.001" / "documents.parquet", tmp_path],
        [tmp_path / "none", tmp_path / "new"],
    ):
        with pytest.raises(SystemExit, match="2"):
            main(["redact", *map(str, paths)])
    assert not any(tmp_path.iterdir())
