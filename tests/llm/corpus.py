"""Synthetic text and document helpers for tests."""

import random

from loanbook.sources.tables import create_small_df

SYLLABLES = {
    "en": "th er on an ing ed st ou wh ly".split(),
    "de": "sch ein ung ge ich keit ü ä pf tz".split(),
    "ru": "ст но ов ен ра ни ко жи ый ша".split(),
}


def words(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, num_words, lang))


def documents(spark, texts, extra_columns=()):
    """Create a DataFrame from texts (numbered from 0) or (doc_id, text) pairs.

    Each name in `extra_columns` adds a constant string column, for testing column name collisions.
    """
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    df = create_small_df(spark, rows, "doc_id bigint, text string")
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def collect_by_key(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
