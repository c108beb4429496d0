"""Small made-up corpora for the corpus operators."""

from __future__ import annotations

import random

import pytest

#: Extra columns whose names operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, size long, kept string, row int, name int"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdeilmnorst") for _ in range(draw.randint(2, 8))) for _ in range(count)]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, a long text, copies, near copies, repeated rows and ties."""
    base = words(1, 60)
    near = [*base[:30], "changed", *base[31:]]
    long = words(2, 6000)
    texts = [
        " ".join(base), "  ".join(base), " ".join(near), None, "", " \t\n", "one", "two words", " ".join(long), " ".join(long),
        " ".join([*long[:-1], "end"]), "tie\n" * 30, "é😀 ß 中文 " * 20, " ".join(words(3, 40)), " ".join(words(3, 40)),
    ]
    rows = [(i, t, [None, "a", "b"][i % 3], "en", 7, i, "x", 1, 2) for i, t in enumerate(texts)]
    rows.append(rows[13])
    return [*rows, (None, " ".join(words(4, 40)), "a", None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
