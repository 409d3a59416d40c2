"""The corpus queries and the pipeline on the sample tables."""

import hashlib
import html
import inspect
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanbook.llm import queries
from loanbook.plain_sql import load_statement
from loanbook.running import run_concurrently
from loanbook.sources import folders
from loanbook.sources.scratch import temporary_table
from loanbook.sources.tables import create_small_df
from tests.books import write_tables
from tests.llm.corpus import collect_by_key, documents, generate_text
from tests.llm.test_quality import generate_mixed_quality_texts
from tests.llm.test_secret_scan import KEY, reference_spans
from tests.llm.test_tokens import reference_token_ids
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_components, queries.nearest_embeddings]
)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        assert_same_rows(
            query(spark, folder),
            connection.sql(load_statement(query.__name__)).fetchall(),
        )


def test_quality_accuracy_on_holdout_set(spark, folder):
    predictions = collect_by_key(queries.quality_scores(spark, folder))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    labels = column(folder, "labels", "quality")
    assert (
        np.mean(
            [
                predictions[doc_id].predicted == label
                for doc_id, label in labels.items()
                if predictions[doc_id].held_out
            ]
        )
        > 0.97
    )


def test_language_accuracy_on_holdout_set(spark, folder):
    predictions = collect_by_key(queries.document_languages(spark, folder))
    languages = column(folder, "documents", "lang")
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == lang
                for doc_id, lang in languages.items()
                if predictions[doc_id].held_out
            ]
        )
        > 0.97
    )


def test_formatted_chats_include_every_turn(spark, folder):
    chats = collect_by_key(queries.formatted_chats(spark, folder), "conv_id")
    for turn in pq.read_table(f"{folder}/conversations.parquet").to_pylist():
        assert (
            f"{turn['role']}\n{turn['text']}<|im_end|>" in chats[turn["conv_id"]].text
        )


def test_extracts_article_text_from_pages(spark, folder):
    extracted = collect_by_key(queries.page_texts(spark, folder), "page_id")
    for page_id, page in column(folder, "pages", "html").items():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert extracted[page_id][2:] == (expected, len(expected))


def test_flags_documents_containing_benchmark_items_as_contaminated(spark, folder):
    items = [
        " ".join(item.split()) for item in column(folder, "benchmark", "text").values()
    ]
    texts = {
        doc_id: " ".join(text.split())
        for doc_id, text in column(folder, "documents", "text").items()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = set(
        collect_by_key(queries.benchmark_leaks(spark, folder).filter("contaminated"))
    )
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= len(expected_ids) // 5
    )


def test_secret_spans_and_digests_match_reference(spark, folder):
    actual = collect_by_key(queries.secret_spans(spark, folder))
    for doc_id, text in column(folder, "documents", "text").items():
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert actual[doc_id] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_stored_token_ids_match_reference(spark, folder):
    texts = column(folder, "documents", "text")
    ids = reference_token_ids(queries.FILE_VOCABULARY, texts.values())
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert_same_rows(
        queries.stored_token_ids(spark, folder),
        zip(texts, starts, map(len, ids), map(checksum, ids)),
    )


def test_packed_chunks_fill_sequences_contiguously(spark, folder):
    texts = column(folder, "documents", "text")
    sequence_lengths = {}
    ids_by_doc = dict(
        zip(texts, reference_token_ids(queries.PACKING_VOCABULARY, texts.values()))
    )
    for chunk in queries.packed_pieces(spark, folder).orderBy("offset").collect():
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            checksum(token_ids[chunk.start :][: chunk.length]),
            len(token_ids),
        )
        assert chunk.offset == sequence_lengths.get(chunk.sequence_id, 0)
        sequence_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) == sum(map(len, ids_by_doc.values())) > 4_000 * len(sequence_lengths)


def write_auxiliary_tables(spark, data_dir, labels, benchmark_items):
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_filters_or_redacts_expected_rows(spark, tmp_path):
    # Synthetic data: even ids are low quality. The extra rows add a near-duplicate, a benchmark leak, an access key and edge cases.
    rng = random.Random(8)
    texts = generate_mixed_quality_texts(8, 80)
    benchmark_item = generate_text(rng, 30)
    long_text = generate_text(rng, 30_000)
    injected_rows = [
        (101, f"{long_text} more"),
        (103, f"{generate_text(rng, 90)} {benchmark_item}"),
        (105, f"{generate_text(rng, 90)} {KEY}"),
    ]
    rows = [
        *enumerate(texts),
        (99, long_text),
        *injected_rows,
        (1, texts[1]),
        (None, generate_text(rng, 50)),
        (106, None),
        (108, ""),
    ]
    write_auxiliary_tables(
        spark,
        tmp_path,
        [(doc_id, doc_id % 2) for doc_id in [*range(80), 106]],
        [(1, benchmark_item)],
    )
    docs = documents(
        spark, rows, ["score", "row", "leaks", "secrets", "length", "lang"]
    )
    input_dtypes, removed_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = collect_by_key(docs)
        docs = temporary_table(stage(spark, docs, str(tmp_path)))
        removed_ids.append(before.keys() - collect_by_key(docs).keys())
        assert docs.dtypes == input_dtypes
    assert removed_ids == [{*range(0, 80, 2), 106, 108}, {101}, {103}, set()]
    assert collect_by_key(docs)[105].text.endswith(" [REDACTED]") and docs.count() == 43
    sequences = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(
        collect_by_key(docs)
    )


def test_deletes_intermediate_table_after_next_stage_is_written(
    spark, folder, monkeypatch
):
    input_files, exists_by_stage = [], []

    def passthrough_stage(spark, docs, sf_dir):
        input_files.append(docs.inputFiles()[0])
        exists_by_stage.append([folders.exists(spark, file) for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", passthrough_stage)] * 3)
    assert corpus_pipeline.run(spark, folder).count() == len(
        column(folder, "documents", "text")
    )
    assert exists_by_stage[-1] == [True, False, True]
    assert [folders.exists(spark, file) for file in input_files] == [True, False, False]


def test_queries_and_pipeline_handle_empty_input(spark, folder, tmp_path):
    table_names = (
        "documents",
        "labels",
        "benchmark",
        "pages",
        "conversations",
        "embeddings",
    )
    empty_data_dir = write_tables(
        tmp_path,
        {
            name: pq.read_schema(f"{folder}/{name}.parquet").empty_table()
            for name in table_names
        },
    )
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {name: job for name, job in functions if "sf_dir" in job.__annotations__}
    jobs["pipeline"] = corpus_pipeline.run
    results = run_concurrently(
        spark,
        {
            name: lambda job=job: job(spark, empty_data_dir).collect()
            for name, job in jobs.items()
        },
    )
    assert list(results.values()) == [[]] * 11
