"""Small document tables, with rows that are easy to get wrong.  All texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, range int, label int, fingerprint string"


def sentence(rng, words=60):
    return " ".join("".join(rng.choice(["ba", "ko", "li", "mu", "ne", "ra", "so", "ti"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts():
    """Ids and texts: null, empty, blank, copies, a near copy, a long run, accents, controls, a repeated row, no id."""
    rng = random.Random(5)
    base = sentence(rng, 300)
    texts = [None, "", " \n\t ", base, base, base.replace("ba", "ba", 1) + " ende", "a" * 30_000, "Ünïcödé ÉÉ straße 漢字 😀 ǅ",
             "\x00\x1c\x85 tab\ttab", *(sentence(rng) for _ in range(12))]
    rows = list(enumerate(texts, 10))
    return [*rows, rows[5], (None, sentence(rng)), (None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None, 0, 1.0, 7, 1, "x") for i, t in odd_texts], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
