import random
from collections import Counter

import numpy as np
import pytest

from loanbook.llm.language import (
    DIMENSIONS,
    letter_vectors,
    train_language_model,
    with_language,
)
from loanbook.sources.tables import create_small_df
from tests.llm.corpus import SYLLABLES, collect_by_key, documents, generate_text

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (lang, generate_text(random.Random(seed), 60, lang))
    for lang in SYLLABLES
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "unlabelled"), ("xx", None), ("yy", "123")]
    return train_language_model(
        create_small_df(
            spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA
        ).repartition(3)
    )


def reference_profile(texts):
    counts = Counter()
    for text in texts:
        normalized = (
            " "
            + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())
            + " "
        )
        counts.update(zip(normalized, normalized[1:], normalized[2:]))
    profile = np.zeros(DIMENSIONS)
    for trigram, count in counts.items():
        first, second, third = letter_vectors(
            np.array([ord(letter) for letter in trigram]), DIMENSIONS
        )
        profile += np.rint(4 * count**0.5) * (
            np.roll(first, 2) * np.roll(second, 1) * third
        )
    return profile / np.linalg.norm(profile)


def test_predicts_language_and_cosine_score_for_unseen_texts(spark, model):
    rng = random.Random(99)
    cases = [
        (lang, f"12, {generate_text(rng, rng.randint(4, 40), lang).title()}!")
        for lang in SYLLABLES
        for _ in range(10)
    ]
    predictions = collect_by_key(
        with_language(documents(spark, [text for _, text in cases]), model)
    )
    prototypes = {
        lang: reference_profile(text for label, text in TRAINING_ROWS if label == lang)
        for lang in SYLLABLES
    }
    assert model.languages == ["de", "en", "ru"]
    for doc_id, (lang, text) in enumerate(cases):
        assert predictions[doc_id].lang_pred == lang
        assert predictions[doc_id].score == pytest.approx(
            reference_profile([text]) @ prototypes[lang], abs=1e-8
        )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(5)
    mostly_german = generate_text(rng, 300) + " " + generate_text(rng, 200_000, "de")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ 😀"),
        (4, mostly_german),
        (None, "字"),
        (6, "ther"),
        (6, "ther"),
    ]
    result = with_language(
        documents(spark, rows, ["score", "lang_pred", "lang"]), model
    )
    predictions = collect_by_key(result)
    assert all(
        (predictions[doc_id].lang_pred, predictions[doc_id].score) == ("und", 0)
        for doc_id in (1, 2, 3)
    )
    assert (
        predictions[4].lang_pred == "de"
        and predictions[None].lang_pred in model.languages
        and result.count() == 7
    )
    assert with_language(documents(spark, [None, "7"]), model).select(
        "lang_pred"
    ).distinct().collect() == [("und",)]


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        create_small_df(
            spark, [("b", "same words"), ("a", "same words")], LABELLED_SCHEMA
        )
    )
    assert with_language(documents(spark, ["same words"]), tied_model).first()[2:] == (
        "a",
        1.0,
    )


def test_handles_empty_input(spark, model):
    untrained = train_language_model(create_small_df(spark, [], LABELLED_SCHEMA))
    assert (
        with_language(documents(spark, ["text"]), untrained).first().lang_pred == "und"
    )
    assert with_language(documents(spark, []), model).collect() == []
