"""Runs of repeated words, against a search that tries every period at every place."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.periodic_runs import find_runs, run_digests, with_runs
from larder.llm.words import Texts


def every_run(words: list[str], shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period), found by comparing the words at every distance."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            if not s and start is not None:
                if i - start + q >= max(shortest, repeats * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((a, n, q) for (a, n), q in found.items())


def periodic(rng: Random) -> list[str]:
    words = []
    while len(words) < 400:
        root = [rng.choice("ab" if rng.random() < 0.4 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 17, 33, 60]))]
        words += (root * rng.randint(1, 6))[: rng.randint(5, 250)]
    return words


@pytest.mark.parametrize("shortest,repeats", [(24, 3), (3, 3), (30, 4), (1, 5)])
def test_equals_a_plain_search(shortest, repeats):
    rng = Random(shortest)
    texts = [periodic(rng) for _ in range(40)] + [["a"] * 500, [], ["a", "b"] * 12, ["a"] * 23]
    t = Texts(pa.array([" ".join(w) for w in texts]))
    got = find_runs(t.word_hashes(), t.doc, shortest, repeats)
    want = [(k, *r) for k, words in enumerate(texts) for r in every_run(words, shortest, repeats)]
    assert got == want and len(want) > 40


def test_texts_collapse_to_one_period(spark, odd_docs, no_docs):
    rows = [(0, "start " + "x y\n\n" * 12 + " end"), (1, "one two"), (2, None), (3, "é " * 30), (3, "é " * 30), (None, " ")]
    got = sorted(with_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=str)
    by = {r.doc_id: r for r in got}
    assert by[0].runs == [(1, 24, 2)] and by[0].collapsed == "start x y end"
    assert by[1].runs == [] and by[1].collapsed == "one two"
    assert by[2].runs == by[None].runs == [] and by[2].collapsed == by[None].collapsed == ""
    assert [r.collapsed for r in got if r.doc_id == 3] == ["é", "é"]
    assert run_digests(odd_docs).count() == odd_docs.count()
    assert run_digests(no_docs).count() == 0


def test_ties_go_to_the_first_run(spark):
    text = "a b c d e f g h " * 4 + "- " + "i j k l m n o p " * 4
    r = run_digests(spark.createDataFrame([(5, text)], "doc_id long, text string")).first()
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (2, 0, 32, 8, 4000)


def test_long_texts_with_few_words_take_one_pass():
    words = np.zeros(3_000_000, np.uint64)
    assert find_runs(words, np.zeros(len(words), np.int64), 24, 3) == [(0, 0, len(words), 1)]
