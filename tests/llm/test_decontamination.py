"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import unicodedata

import numpy as np
import pytest

from loanbook.llm import decontamination
from loanbook.llm.decontamination import LeakSettings, drop_contaminated, with_leaks
from loanbook.llm.tiling import greedy_string_tiling
from loanbook.sources.scratch import temporary_table
from loanbook.sources.tables import create_small_df
from tests.llm.corpus import collect_by_key, documents, generate_text, words
from tests.support import physical_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(p, t):
        pairs = zip([*pattern[p:], "end"], [*text[t:], "stop"])
        return next(i for i, (left, right) in enumerate(pairs) if left != right)

    while pattern and text:
        neg_length, p, t = min(
            (-match_length(p, t), p, t)
            for p in range(len(pattern))
            for t in range(len(text))
        )
        if -neg_length < min_match:
            break
        pattern[p : p - neg_length], text[t : t - neg_length] = ["end"] * -neg_length, [
            "stop"
        ] * -neg_length
        tiles.append((t, p, -neg_length))
    return sorted(tiles)


def test_greedy_string_tiling_matches_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        pattern, text = (
            rng.choices(range(rng.randint(1, 3)), k=rng.randint(0, 30))
            for _ in range(2)
        )
        min_match = rng.randint(1, 4)
        tiles = greedy_string_tiling(
            np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
        )
        assert tiles == reference_tiles(pattern, text, min_match)


def test_seed_join_finds_all_leaks_regardless_of_sharding(spark):
    rng = random.Random(2)
    items, texts = (
        [rng.choices("abc", k=rng.randint(2, max_words)) for _ in range(15)]
        for max_words in (16, 50)
    )
    expected = [
        [
            (item_id, num_covered / len(item), tiles)
            for item_id, item in enumerate(items)
            if 2
            * (num_covered := sum(tile[2] for tile in reference_tiles(item, text, 4)))
            >= len(item)
            for tiles in [reference_tiles(item, text, 4)]
        ]
        for text in texts
    ]
    docs_df = documents(spark, map(" ".join, texts))
    benchmark_df = create_small_df(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    assert sum(map(len, expected)) > 20
    for settings in (LeakSettings(), LeakSettings(shard_bytes=150)):
        assert [
            row.leaks
            for row in sorted(with_leaks(docs_df, benchmark_df, settings).collect())
        ] == expected


def test_detects_reordered_and_edited_items_among_edge_case_rows(spark):
    rng = random.Random(3)
    item = words(rng, 40, "de")
    reordered = " ".join(
        [*item[25:], generate_text(rng, 50), *item[:12], "and", *item[12:25]]
    )
    edited = (
        "«"
        + ", ".join(word.title() if i % 10 else "other" for i, word in enumerate(item))
        + "»"
    )
    rows = [
        *[
            (1, reordered),
            (2, edited),
            (None, generate_text(rng, 200_000) + " " + " ".join(item)),
            (1, reordered),
        ],
        *[(5, (" ".join(item[:10]) + " ") * 9), (6, None), (7, ""), (8, "too short")],
    ]
    docs_df = documents(spark, rows, ["leaks", "row", "item_id"])
    benchmark_df = create_small_df(
        spark,
        [(7, " ".join(item))] * 2 + [(8, None), (None, ""), (9, "too short")],
        BENCHMARK_SCHEMA,
    )
    actual = {
        doc_id: [leak[:2] for leak in row.leaks]
        for doc_id, row in collect_by_key(with_leaks(docs_df, benchmark_df)).items()
    }
    assert actual == {
        1: [(7, 1.0)],
        2: [(7, 0.9)],
        None: [(7, 1.0)],
        5: [],
        6: [],
        7: [],
        8: [],
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert sorted(clean_df.collect()) == docs_df.collect()[
        4:
    ] and "Exchange" not in physical_plan(clean_df)


def test_detects_items_across_unicode_variants(spark):
    french = "Quel défi a fini à côté du fief où a été fixé le défilé"
    chinese = "下列哪一项是光合作用产生的主要气体"
    variants = [
        unicodedata.normalize("NFD", french),
        french.replace("fi", "\ufb01"),
        french.replace("f", "f\u00ad"),
        french.translate({code: code + 0xFEE0 for code in range(ord("!"), ord("~"))}),
    ]
    docs_df = documents(
        spark, [*variants, f"今天的问题是{chinese}请回答", "植物通过光合作用生长"]
    )
    actual = sorted(
        with_leaks(
            docs_df,
            create_small_df(spark, [(1, french), (2, chinese)], BENCHMARK_SCHEMA),
        ).collect()
    )
    assert [[leak[:2] for leak in row.leaks] for row in actual] == [
        *[[(1, 1.0)]] * 4,
        [(2, 1.0)],
        [],
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_sharded_benchmark_does_not_materialize_corpus(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng, temp_tables = random.Random(4), []
    first, second, third = items = [generate_text(rng, 20, "de") for _ in range(3)]
    rows = [
        *[(1, first)] * 50,
        (1, "clean"),
        (None, f"{third} {first} {second}"),
        (None, None),
        (4, ""),
        (5, third),
    ]
    docs_df = documents(spark, rows, ["digest", "earlier", "row"])

    def temporary_table_spy(df):
        temp_tables.append(temporary_table(df))
        return temp_tables[-1]

    monkeypatch.setattr(decontamination, "temporary_table", temporary_table_spy)
    actual = with_leaks(
        docs_df,
        create_small_df(spark, enumerate(items), BENCHMARK_SCHEMA),
        LeakSettings(shard_bytes=1),
    ).collect()
    assert len(actual) == len(rows) and {row[2:5] for row in actual} == {("extra",) * 3}
    for row in actual:
        assert [leak.item_id for leak in row.leaks] == [
            i for i, item in enumerate(items) if item in (row.text or "")
        ]
    assert len(temp_tables) > 2 and max(table.count() for table in temp_tables) == len(
        items
    )


def test_handles_empty_tables(spark):
    docs_df = documents(spark, ["a b c d"])
    benchmark_df = create_small_df(spark, [(1, "a b c d")], BENCHMARK_SCHEMA)
    assert with_leaks(docs_df.limit(0), benchmark_df).collect() == []
    for empty_benchmark_df in (
        benchmark_df.limit(0),
        create_small_df(spark, [(1, None)], BENCHMARK_SCHEMA),
    ):
        assert with_leaks(docs_df, empty_benchmark_df).first().leaks == []
