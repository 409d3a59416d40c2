"""Tests for tokenization, token files and sequence packing."""

import dataclasses
import io
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from loanbook.errors import InputError
from loanbook.llm import tokens
from loanbook.llm.packing import assign_sequences, pack_documents, plan_packing_patterns
from loanbook.llm.queries import FILE_VOCABULARY, PACKING_VOCABULARY
from loanbook.llm.token_files import read_blocks, read_token_files, write_token_files
from loanbook.sources.tables import create_small_df
from tests.llm.corpus import documents, generate_text

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"
EDGE_CASE_CHARS = [
    *" ,.\n" * 4,
    *"asAΣİ1'\t\r\x1c\x85\xa0\u0301\u0338\u2003\u3000é字😀<=",
]
EDGE_CASE_CHARS += ["'s", "'ll", "<|endoftext|>", "the"]


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]


def generate_edge_case_rows(seed):
    rng = random.Random(seed)
    rows = [
        (3 * i - 50, generate_text(rng, rng.randint(1, 40), rng.choice(["en", "ru"])))
        for i in range(150)
    ]
    rows += [
        (1000, None),
        (1001, ""),
        (2**40, generate_text(rng, 60_000)),
        (1003, "twice"),
        (1003, "twice"),
        (None, "no id"),
    ]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "vocabulary", [FILE_VOCABULARY, PACKING_VOCABULARY], ids=lambda vocab: vocab.file
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 2_000)
    rng = random.Random(1)
    encoder = tokens.Encoder(vocabulary.definition())
    for _ in range(10):
        texts = pa.array(
            [
                "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(0, 25)))
                for _ in range(1_000)
            ]
        )
        for actual, expected in zip(
            encoder.by_words(texts), encoder.whole(texts), strict=True
        ):
            assert np.array_equal(actual, expected)
    assert encoder.by_words(pa.array(["", ""]))[1].tolist() == [0, 0, 0]


def test_encodes_full_text_when_tokens_span_words(spark, tmp_path):
    tokenizer = Tokenizer.from_str(FILE_VOCABULARY.definition())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "other.json"))
    vocabulary = tokens.Vocabulary(str(tmp_path / "other.json"), 0)
    text = "one, two.\nthree"
    (expected,) = reference_token_ids(vocabulary, [text])
    assert (
        pack_documents(documents(spark, [text]), vocabulary, len(expected))
        .first()
        .input_ids
        == expected
    )
    with pytest.raises(InputError):
        pack_documents(
            documents(spark, [text]), dataclasses.replace(vocabulary, by_words=True)
        )


def test_token_files_round_trip_in_order(spark, tmp_path, small_tasks):
    rows = generate_edge_case_rows(2)
    output_dir = tmp_path / "token files"
    manifest = write_token_files(
        documents(spark, rows, ["ids", "start"]), FILE_VOCABULARY, str(output_dir)
    ).collect()
    (output_dir / "tokens-000000-failed.svb").write_bytes(b"left by a lost task")
    stored = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    sorted_rows = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    )
    expected = reference_token_ids(FILE_VOCABULARY, [text for _, text in sorted_rows])
    assert [row.doc_id for row in stored] == [
        doc_id for doc_id, _ in sorted_rows
    ] and len(manifest) > 3
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected
    assert [row.start + row.n_tokens for row in stored] == np.cumsum(
        [len(ids) for ids in expected]
    ).tolist()

    largest = max(manifest, key=lambda entry: entry.n_tokens)
    content = (output_dir / largest.file).read_bytes()
    assert len(content) < 1.3 * largest.n_tokens
    with pytest.raises(ValueError, match="damaged"):
        list(read_blocks(io.BytesIO(content[:-1] + bytes([content[-1] ^ 1]))))
    with pytest.raises(InputError):
        write_token_files(documents(spark, rows), FILE_VOCABULARY, str(output_dir))


def test_packs_every_token_exactly_once(spark):
    rows = generate_edge_case_rows(3)
    unpacked = defaultdict(list)
    sequences = pack_documents(
        documents(spark, rows, ["length", "offset"]), PACKING_VOCABULARY, 128, -1
    ).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    for row in sequences:
        assert (
            row.input_ids[row.n_tokens :] == [-1] * (128 - row.n_tokens)
            and sum(row.lengths) == row.n_tokens
        )
        for doc_id, start, length, end in zip(
            row.doc_ids, row.starts, row.lengths, np.cumsum(row.lengths)
        ):
            unpacked[doc_id] += enumerate(row.input_ids[end - length : end], start)
    doc_counts = Counter(doc_id for doc_id, _ in rows)
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(PACKING_VOCABULARY, [text for _, text in rows])
    ):
        assert sorted(unpacked[doc_id]) == sorted(
            list(enumerate(ids)) * doc_counts[doc_id]
        )


def test_packing_plan_is_complete_and_close_to_worst_fit_decreasing():
    rng = random.Random(4)
    for _ in range(100):
        histogram = {
            rng.randint(1, 64): rng.choice([1, 3, 20, 300])
            for _ in range(rng.randint(1, 25))
        }
        patterns, packed_counts, baseline_bins = (
            plan_packing_patterns(histogram, 64),
            Counter(),
            [],
        )
        for pattern in patterns:
            assert (
                pattern.used
                == sum(length * repeats for length, repeats in pattern.contents)
                <= 64
            )
            packed_counts.update(
                {
                    length: repeats * pattern.count
                    for length, repeats in pattern.contents
                }
            )
        for length in sorted(Counter(histogram).elements(), reverse=True):
            baseline_bins.sort()
            baseline_bins.append(
                length
                + (
                    baseline_bins.pop(0)
                    if baseline_bins and baseline_bins[0] + length <= 64
                    else 0
                )
            )
        assert packed_counts == histogram and sum(
            pattern.count for pattern in patterns
        ) <= 1.15 * len(baseline_bins)


def test_packing_plan_scales_to_large_counts():
    patterns = plan_packing_patterns({100: 10**12, 7: 5}, 4096)
    assert (
        sum(pattern.count for pattern in patterns) == 10**12 // 40
        and len(patterns) == 2
    )


def test_sequence_assignment_is_independent_of_partitioning(spark, configure):
    chunks = create_small_df(
        spark, [(i, 0, 10 if i % 3 else i % 50 + 1) for i in range(600)], PIECES_SCHEMA
    )
    chunks = chunks.selectExpr(
        "*", "1 AS rank", "2 AS stripe", "3 AS piece", "4 AS offset"
    )
    expected = sorted(assign_sequences(chunks, 50).collect())
    configure({"spark.sql.shuffle.partitions": "3"})
    assert sorted(assign_sequences(chunks.repartition(7), 50).collect()) == expected
    with pytest.raises(InputError):
        assign_sequences(chunks, 40)


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), FILE_VOCABULARY, str(tmp_path)
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack_documents(documents(spark, []), PACKING_VOCABULARY).collect() == []
