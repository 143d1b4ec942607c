"""Documents that the tests of several operators share."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def words():
    """A maker of ``n`` random words, the same in every run."""
    source = random.Random(11)
    return lambda n: ["".join(source.choices("abcdefghijklmnop", k=source.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows that a corpus may hold: null, empty and blank texts, null columns, copies and one very long text, with
    extra columns that share names with what the operators add."""
    schema = (
        "doc_id long, text string, lang string, source string, n_chars long, "
        "quality string, copy int, id int, component_id int, source_key string, kept boolean"
    )
    prose = " ".join(f"word{i % 97} and{i}" for i in range(60))
    texts = [None, "", " \t\n", "one", "one", prose, prose, prose.upper(), "ß 日本 😀", "long " * 200_000, "\x00 <|im_end|>"]
    rows = [
        (i, t, None if i % 3 else "en", None if i % 4 == 0 else "a", None if t is None else len(t), "q", 7, 7, 7, "k", None)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, schema)
