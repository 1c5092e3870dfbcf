"""Archives read back exactly; the language model against a plain version and on held-out text."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from larder.llm import lm_score, warc
from larder.llm.ngram_trie import Trie, write_trie


def test_archives_round_trip(spark, tmp_path):
    long = "<p>née</p>" * 200
    rows = [(1, "http://a/1", long), (2, "http://a/2", long), (3, None, None), (4, "http://a/4\r\nX: y", "a\r\n\r\nb"), (5, "u", "a\r\n\r\nb"), (None, None, "<i>"), (2, "http://a/2", long)]
    rows += [(100 + k, f"http://b/{k}", f"<html>{k} " + "some text " * k) for k in range(300)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = warc.read_archives(spark, str(tmp_path / "w")).collect()
    want = []
    for page_id, _, html in rows:
        raw = (html or "").encode()
        revisit = html == long and page_id == 1
        want.append((page_id, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", 2 if revisit else None, None if revisit else raw))
    assert sorted(map(repr, want)) == sorted(repr((r[0], r[1], r[2], r[3], r[4], None if r[5] is None else bytes(r[5]))) for r in got)
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("common", [0, 1, 2, 100])
def test_repeated_contents_are_kept_once(spark, common):
    contents = {"a": 40, "b": 7, "c": 2, "d": 1}
    rows = [(10 * n + k, text * 1000) for k, (text, times) in enumerate(contents.items()) for n in range(times)] + [(None, "a" * 1000), (5, "short"), (6, "short")]
    got = warc.with_originals(spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' AS url"), common=common).collect()
    owner = {text * 1000: max(i for i, t in rows if i is not None and t == text * 1000) for text in contents}
    want = [(i, len(t), None if owner.get(t, i) == i else owner[t]) for i, t in rows]
    assert sorted(map(repr, want)) == sorted(repr((r.page_id, r.size, r.refers_to)) for r in got)
    assert all((r.html == "") == (r.refers_to is not None) for r in got)


def test_trie_in_a_mapped_file_finds_pairs(tmp_path):
    rng = np.random.default_rng(0)
    words = np.unique(rng.integers(0, 1 << 63, 40_000, dtype=np.uint64) * np.uint64(2))
    counts = rng.integers(0, 4, len(words))
    pointers = np.concatenate([[0], np.cumsum(counts)]).astype(np.uint64)
    contexts = np.concatenate([np.sort(rng.choice(1 << 30, n, replace=False)) for n in counts]).astype(np.uint64)
    backoffs, logs = rng.normal(size=len(words)), rng.normal(size=len(contexts))
    (tmp_path / "trie").write_bytes(write_trie(words, backoffs, pointers, contexts, logs))
    trie = Trie(np.memmap(tmp_path / "trie", np.uint8, "r"))
    owner = np.repeat(np.arange(len(words)), counts)
    value, known = trie.read(words[owner], contexts)
    assert known.all() and np.abs(value - logs).max() < 1e-3
    value, known = trie.read(words, np.full(len(words), 1 << 31, np.uint64))
    assert known.all() and np.abs(value - backoffs).max() < 1e-3
    assert not trie.read(words + np.uint64(1), np.zeros(len(words), np.uint64))[1].any()


def plain_scores(docs):
    split = {i: [*(t or "").lower().split(), None] for i, t in docs}
    train = [w for i, w in split.items() if crc32(str(i).encode()) % 10]
    one = Counter(x for w in train for x in w)
    two = Counter(p for w in train for p in zip(["<s>", *w], w))
    total = sum(one.values())
    p = lambda w: (one[w] + 0.1) / (total + 0.1 * (len(one) + 1))
    context = lambda w: one[None] if w == "<s>" else one[w]
    pair = lambda u, w: (two[u, w] + lm_score.PRIOR * p(w)) / (context(u) + lm_score.PRIOR)
    return {i: (len(w), sum(one[x] > 0 for x in w), total, sum(math.log10(p(x)) for x in w), sum(math.log10(pair(u, x)) for u, x in zip(["<s>", *w], w))) for i, w in split.items()}


def test_scores_equal_a_plain_model(spark):
    rng = np.random.default_rng(3)
    docs = [(k, " ".join(f"W{x}" for x in rng.zipf(1.5, rng.integers(0, 60)) % 50)) for k in range(300)] + [(900, None)]
    got = {r.doc_id: r for r in lm_score.language_scores(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, (n, known, total, base, score) in plain_scores(docs).items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total) and r.held_out == (crc32(str(i).encode()) % 10 == 0)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score, abs=1e-3 * n)


def test_word_pairs_help_on_held_out_text(spark, data_dir):
    rows = lm_score.document_scores(spark, f"{data_dir}/sf0.01").where("held_out").selectExpr("sum(score) AS model", "sum(base_score) AS base").first()
    assert rows.model > rows.base


def test_scores_cover_odd_rows(odd_docs, no_docs):
    assert lm_score.language_scores(odd_docs).count() == odd_docs.count()
    assert lm_score.language_scores(no_docs).count() == 0
