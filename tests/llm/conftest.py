"""Small document tables that the tests of this folder share."""

from __future__ import annotations

import random

import pytest

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, words string, length int, fill int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(("river", "stone", "light", "Über", "garçon", "walks,", "over.", "12", "a", "the")) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Nulls, empty and blank texts, repeats, odd spacing, letters of many scripts, and one very long text."""
    rng = random.Random(7)
    shared = sentence(rng, 80)
    return [
        None,
        "",
        " \n\t ",
        "one",
        "two words",
        sentence(rng, 60) + " " + shared,
        shared + " " + sentence(rng, 30),
        shared,
        shared,
        "a  b   c\n\n\nd\t\te  \n f　 g\x00h",
        "don't we'll stop... İstanbul Σ ΑΣ É é 日本語 テキスト。 😀 <|endoftext|> x<|endoftext|>",
        "x" * 5000,
        sentence(rng, 20_000),
        None,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as documents, with columns whose names the operators also use inside."""
    rows = [(i, t, None if i % 5 == 0 else "en", f"src{i % 3}", "w", i, None) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCS_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)
