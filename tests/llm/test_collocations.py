"""Collocations, against counts of every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from larder.llm import collocations as module
from larder.llm.collocations import collocations, common_phrases


def plain(rows, least, longest=4, covered=80, top=2000):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {}
        for p, a in found.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inner[p[i:j]] = max(a, inner.get(p[i:j], 0))
        rows = []
        for p, a in found.items():
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * inner.get(p, 0) < covered * a:
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("slice_words,top", [(1 << 21, 2000), (50, 7)])
def test_equals_plain_counts(spark, monkeypatch, slice_words, top):
    monkeypatch.setattr(module, "SLICE_WORDS", slice_words)
    rng = Random(3)
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(
        rng.choice(["New York City", "new", "york", "in the end", "The", "été", "\x0bx", "a\tb", "日本"]) + rng.choice([" ", " ", "  ", ", ", "\n", "\x1c"])
        for _ in range(rng.randint(0, 40)))) for _ in range(200)]
    rows += [("en", None), ("fr", ""), (None, None), rows[0], rows[0]]
    got = collocations(spark.createDataFrame(rows, "lang string, text string"), least=5, top=top).collect()
    want = plain(rows, 5, top=top)
    assert sorted(map(tuple, got)) == want and len(want) > 12


def test_phrases_travel_in_less_space_than_their_texts(spark):
    """Any two of 3000 common words may follow each other, so nearly every pair is a phrase of its own to count."""
    rng = Random(5)
    texts = [" ".join(f"common{rng.randrange(3000)}" for _ in range(2000)) for _ in range(200)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    hashes = np.array([r.hash for r in module.word_counts(docs).where("word IS NOT NULL").select("hash").distinct().collect()])
    known = spark.sparkContext.broadcast(np.sort(hashes.view(np.uint64)))
    sent = module.phrase_counts(docs, 2, known, None, 3).collect()
    assert sum(int(module.unpacked(r.n).sum()) for r in sent) == 200 * 1999
    assert sum(len(r.words) + len(r.n) for r in sent) < sum(map(len, texts)) / 2


def test_tables_without_phrases(spark, odd_docs, no_docs):
    assert collocations(no_docs).count() == 0
    got = collocations(odd_docs, least=9).collect()
    assert sorted(map(tuple, got)) == plain([(r.lang, r.text) for r in odd_docs.collect()], 9)


def test_corpus_phrases(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("lang", "text").collect()
    got = common_phrases(spark, f"{data_dir}/sf0.01").collect()
    assert sorted(map(tuple, got)) == plain(rows, 30) and got
