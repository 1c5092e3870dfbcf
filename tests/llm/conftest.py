"""Made-up documents shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _kept int, size string"


def sentence(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeimnorst") for _ in range(rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented rows: nulls in every column, empty, blank and very long texts, copies, repeated rows and clashing columns."""
    texts = [None, "", " \n\t ", "one", "a b c d", "naïve café – ok\r\nline two", "x" * 30000, " ".join(sentence(1, 9000))]
    base = sentence(2, 120)
    texts += [" ".join(base)] * 3 + [" ".join([*base[:60], "changed", *base[61:]]), " ".join(sentence(3, 120)), "the same line\nthe same line\n" * 9]
    rows = [(k, t, "en", None if k % 5 == 4 else f"s{k % 3}", len(t or ""), 7, "kept") for k, t in enumerate(texts)]
    rows += [rows[8], rows[12], (None, "no id here at all", None, None, None, None, None), (3, "another text of the same id", "en", "s1", 1, 1, "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
