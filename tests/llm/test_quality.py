"""Tests for the quality classifier. All high- and low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from loanbook.llm import quality
from loanbook.llm.quality import (
    QualitySettings,
    keep_accepted,
    train_quality_model,
    with_quality,
)
from loanbook.sources.tables import create_small_df
from tests.llm.corpus import collect_by_key, documents, generate_text, words
from tests.support import physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(rng):
    uppercase_text = " ".join(word.upper() + "!!" for word in words(rng, 40))
    return rng.choice(
        [uppercase_text, " ".join(word for word in words(rng, 4) for _ in range(15))]
    )


def generate_mixed_quality_texts(seed, count):
    rng = random.Random(seed)
    return [
        (
            generate_text(rng, rng.randint(20, 90))
            if i % 2
            else generate_low_quality_text(rng)
        )
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def training(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (3, 1),
        (4, None),
        (None, 1),
        (5, 7),
        (999, 0),
    ]
    return documents(
        spark, generate_mixed_quality_texts(1, 120), ["label", "bytes"]
    ), create_small_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training)


def test_classifies_unseen_texts(spark, model):
    docs = documents(spark, generate_mixed_quality_texts(2, 100), ["score"])
    assert all(
        row.predicted == row.doc_id % 2 for row in with_quality(docs, model).collect()
    )
    assert (
        sorted(keep_accepted(docs, model).collect())
        == docs.filter("doc_id % 2 = 1").collect()
    )


def test_score_is_softmax_of_mean_embedding(spark, model):
    texts = [*generate_mixed_quality_texts(3, 6), "", "é"]
    scores = collect_by_key(with_quality(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        buckets = np.concatenate(
            [
                bucket_ids
                for bucket_ids, _ in quality._extract_features(
                    pa.array([text]), model.settings
                )
            ]
        )
        exp_logits = np.exp(model.embeddings[buckets].mean(axis=0) @ model.output)
        assert scores[doc_id].score == pytest.approx(
            exp_logits[1] / exp_logits.sum(), abs=1e-4
        )


def test_scores_edge_case_rows_using_full_text(spark, model):
    rng = random.Random(4)
    mostly_low_quality = (
        generate_text(rng, 500)
        + " "
        + " ".join(generate_low_quality_text(rng) for _ in range(3_000))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, mostly_low_quality),
        (None, "ther"),
        (5, "ther"),
        (5, "ther"),
    ]
    scored = with_quality(documents(spark, rows, ["score", "predicted"]), model)
    predictions = collect_by_key(scored)
    assert scored.count() == 6 and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert (
        predictions[1].score == predictions[2].score
        and predictions[None].score == predictions[5].score
        and predictions[3].predicted == 0
    )
    assert "Exchange" not in physical_plan(scored)


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    docs, labels = training
    settings = QualitySettings(max_rows=30, max_bytes=6_000)
    first, second = (
        quality._collect_training_sample(
            docs.repartition(num_partitions),
            labels.repartition(num_partitions),
            "quality",
            settings,
        )
        for num_partitions in (1, 7)
    )
    assert (
        first == second
        and 5 < len(first) < 30
        and sum(first["bytes"].to_pylist()) <= 6_000
    )


def test_untrained_model_accepts_text_with_neutral_score(spark):
    model = train_quality_model(
        documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert with_quality(documents(spark, ["any"]), model).first()[2:] == (0.5, 1)
    assert with_quality(documents(spark, []), model).collect() == []
