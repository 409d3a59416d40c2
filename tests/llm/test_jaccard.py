import random
import re
from itertools import combinations

import numpy as np
import pytest

from loanbook.llm import jaccard, shingles
from loanbook.llm.jaccard import (
    drop_near_duplicates,
    hamming_lower_bound,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import documents, generate_text, words
from tests.support import assert_same_rows


def shingle_set(text, size=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size, 0) + 1)
        if tokens
    )


def brute_force_similar_pairs(sets, percent=75):
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x and y
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if 100 * overlap >= percent * union
    ]


def reference_clusters(sets, percent=75):
    labels = list(range(len(sets)))
    for a, b, _ in brute_force_similar_pairs(sets, percent):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2), "de")
    return edited


@pytest.fixture(scope="module")
def texts():
    """Clusters near the similarity threshold, chained edits, a shared passage, exact duplicates and short texts."""
    rng = random.Random(7)
    word_lists = []
    chain = words(rng, 90)
    passage = words(rng, 40)
    for original in (words(rng, rng.randint(30, 150)) for _ in range(10)):
        word_lists += [
            apply_random_edits(rng, original[rng.randint(0, 6) :], rng.randint(0, 4))
            for _ in range(12)
        ]
    for _ in range(25):
        word_lists += [
            chain := apply_random_edits(rng, chain, 2),
            words(rng, rng.randint(0, 14)) + passage,
        ]
    corpus = list(map(" ".join, word_lists))
    corpus += [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("pairs_per_posting", [3, 50])
def test_clusters_match_brute_force(spark, texts, monkeypatch, pairs_per_posting):
    monkeypatch.setattr(jaccard, "PAIRS_PER_POSTING", pairs_per_posting)
    monkeypatch.setattr(jaccard, "TILE_SIDE", 4)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    assert_same_rows(
        group_near_duplicates(documents(spark, texts)),
        reference_clusters(list(map(shingle_set, texts))),
    )


@pytest.mark.parametrize(("percent", "size"), [(75, 5), (50, 2)])
def test_finds_all_similar_pairs_of_distinct_sets(spark, texts, percent, size):
    sets = [shingle_set(text, size) for text in texts]
    canonical_ids = [
        sets.index(doc_shingles) if doc_shingles else doc_id
        for doc_id, doc_shingles in enumerate(sets)
    ]
    pairs, members = find_similar_pairs(
        documents(spark, texts).repartition(5), percent / 100, size
    )
    assert_same_rows(members, enumerate(canonical_ids))
    assert_same_rows(
        pairs,
        [
            pair
            for pair in brute_force_similar_pairs(sets, percent)
            if set(pair[:2]) <= set(canonical_ids)
        ],
    )


def test_large_cluster_verifies_few_pairs_without_repeats(spark, monkeypatch):
    rng = random.Random(1)
    verified_pairs = []
    original_verify = jaccard._verify
    base_words = words(rng, 150)

    def verify_spy(pairs, index):
        verified_pairs.extend(pairs.collect())
        return original_verify(pairs, index)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    clusters = group_near_duplicates(
        documents(
            spark,
            [" ".join(apply_random_edits(rng, base_words, 1)) for _ in range(1_500)],
        )
    )
    assert clusters.select("component_id").distinct().collect() == [(0,)]
    assert len(verified_pairs) == len(set(verified_pairs)) < 10 * 1_500


def test_suffix_filter_never_overestimates_hamming_distance():
    rng = random.Random(2)
    for _ in range(500):
        x, y = (set(rng.sample(range(40), rng.randint(0, 30))) for _ in range(2))
        bounds = [
            hamming_lower_bound(np.array(sorted(x)), np.array(sorted(y)), depth)
            for depth in (0, 2, 9)
        ]
        assert bounds == sorted(bounds) and bounds[-1] == len(x ^ y)


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 150_000)
    prefix = generate_text(rng, 2_000)
    short_text = "a b c d e f g h"
    rows = [
        *[
            (9, long_text),
            (-4, long_text + " more"),
            (5, prefix + " " + generate_text(rng, 900)),
            (6, prefix + " " + generate_text(rng, 900)),
        ],
        *[
            (1, short_text),
            (2, short_text[:-2]),
            (1, short_text),
            (3, "y"),
            (3, "z"),
            (None, short_text),
            (7, None),
            (8, None),
        ],
    ]
    docs = documents(spark, rows, ["component_id", "block", "count", "row", "place"])
    clusters = group_near_duplicates(docs).select("doc_id", "component_id")
    assert_same_rows(
        clusters,
        [(9, -4), (-4, -4), (5, 5), (6, 6), (1, 1), (2, 1), (3, 3), (7, 7), (8, 8)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), [*rows[1:5], *rows[8:]])


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
