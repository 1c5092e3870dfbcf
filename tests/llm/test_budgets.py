"""Packing, token counts, shards and mixes: exact totals and even sizes."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm import mixing, packing, sharding, token_counts
from larder.llm.tokens import default_vocabulary, encoder


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_remembered_words_give_the_tokenizers_ids(ids_of):
    texts = ["Don't  stop\nhere", "x\x01y \x01", "É é ΣΑΣ İ", "a b c\x1cd", "<|endoftext|> 12 #!?", "", "tab\there\r\n", "It's. (so), Yes.. no, 3. é, .", "<|ENDOFTEXT|> A"]
    got = [np.frombuffer(b, "<u4").tolist() for b in encoder(default_vocabulary()).encode_all(texts)]
    assert got == [ids_of(t) for t in texts]


def test_words_reach_the_tokenizer_once_with_nothing_between(monkeypatch, ids_of):
    words, sent = encoder(default_vocabulary()), []
    ids = words.ids
    monkeypatch.setattr(words, "ids", lambda text, *rest: sent.append(text) or ids(text, *rest))
    got = words.encode_all(["Some words, some more", "more words, some"] * 3)
    assert sorted(" ".join(sent).split()) == [",", "more", "some", "words"]
    assert np.frombuffer(got[1], "<u4").tolist() == ids_of("more words, some")


def test_marks_after_any_letter_give_the_tokenizers_ids(ids_of):
    letters = [chr(c) for c in range(0x3100) if chr(c).isalpha()]
    texts = [f"x{c}. {c}{c}?! x{c},x {c}'s." for c in letters]
    words = encoder(default_vocabulary())
    got = [np.frombuffer(b, "<u4").tolist() for b in words.encode_all(texts)]
    assert got == [ids_of(t) for t in texts]
    words.forget()
    assert words.encode_all(texts[:50]) == [np.array(ids, "<u4").tobytes() for ids in got[:50]]


def test_packing_holds_every_token_once(odd_docs, no_docs, ids_of):
    rows = packing.pack_documents(odd_docs, default_vocabulary(), capacity=512).collect()
    windows = defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 512
    want = Counter()
    pieces = Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows)
    for doc in odd_docs.collect():
        ids = np.array([*ids_of(doc.text), 2], "<u4")
        own = sorted({(r.start, r.length) for r in rows if r.doc_id == doc.doc_id and r.doc_tokens == len(ids)})
        assert sum(n for _, n in own) == len(ids)
        want.update((doc.doc_id, a, n, crc32(ids[a : a + n].tobytes()), len(ids)) for a, n in own)
    assert pieces == want
    assert packing.pack_documents(no_docs, default_vocabulary()).count() == 0


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(0).integers(1, 1025, 1500)
    window = packing.pack(sizes, 4096)
    sums = np.bincount(window, sizes)
    assert sums.max() <= 4096 and sizes.sum() > 0.97 * 4096 * len(sums)
    assert packing.pack(np.array([4096, 1]), 4096).tolist() in ([0, 1], [1, 0])


def test_histogram_answers_every_limit(spark, no_docs):
    lengths = [0, 0, 3, 5, 5, 2000, 5000]
    rows = {r.tokens: r for r in token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "tokens long")).collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r.docs == lengths.count(limit) and r.docs_over == sum(n > limit for n in lengths)
        assert r.truncated_total == sum(min(n, limit) for n in lengths)
        assert r.tokens_upto == sum(n for n in lengths if n <= limit)
    assert token_counts.length_histogram(token_counts.token_lengths(no_docs, default_vocabulary())).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, odd_docs, no_docs):
    rows = [(k, f"copy {k // 5}" if k < 400 else f"text {k}") for k in range(2003)] + [(5000 + k, "hot") for k in range(900)]
    got = sharding.even_shards(spark.createDataFrame(rows, "doc_id long, text string"), 10).collect()
    by = defaultdict(list)
    for r in got:
        by[r.shard].append(r.slot)
    assert len(got) == len(rows) and sorted(by) == list(range(10))
    assert all(sorted(v) == list(range(len(v))) for v in by.values())
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
    homes = defaultdict(set)
    for r in got:
        homes[r.text_crc32].add(r.shard)
    assert sum(len(homes[crc32(f"copy {k}".encode())]) == 1 for k in range(80)) >= 72
    assert len(homes[crc32(b"hot")]) <= 8
    assert sharding.even_shards(odd_docs, 40).count() == odd_docs.count()
    assert sharding.even_shards(no_docs, 40).count() == 0


def test_targets_share_the_excess():
    assert mixing.source_targets([100, 10, 10], [5, 2, 1], 1.5, 2) == pytest.approx([140, 20, 20])
    assert mixing.source_targets([0, 0], [5, 2], 1.5, 2) == [0, 0]


def test_mix_meets_every_budget(spark, odd_docs, no_docs):
    rows = [(k, "w " * (1 + k * 7 % 90), f"s{k % 4}" if k % 9 else None) for k in range(900)]
    taken, sources = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    words = Counter()
    for r in taken.collect():
        assert 0 <= r._mix.times <= 2
        words[r.source] += r._mix.size * r._mix.times
    targets = {r.source: r.target for r in sources.collect()}
    assert taken.count() == 900 and sum(targets.values()) == pytest.approx(1.5 * sum(len(t.split()) for _, t, _ in rows))
    # The lengths of some sources are all even, so an odd budget is missed by one.
    assert all(0 <= t - words[s] < 2 for s, t in targets.items())
    again, _ = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(map(str, again.collect())) == sorted(map(str, taken.collect()))
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix(odd_docs)[0].count() == odd_docs.count()
    assert mixing.mixed_documents(no_docs).count() == 0


def test_large_budgets_are_filled_to_the_word():
    lengths, counts = np.arange(1, 3000), np.full(2999, 40)
    for budget in (0, 1, 99_999, 7_654_321):
        taken = mixing.fill_exactly(lengths, counts, budget)
        assert (taken <= counts).all() and taken @ lengths == budget


def test_every_length_gives_near_the_same_share():
    rng = np.random.default_rng(4)
    lengths, counts = np.arange(1, 5000), rng.integers(0, 60, 4999)
    for share in (0.1, 0.5, 0.93):
        budget = int(share * (lengths @ counts))
        taken = mixing.fill_exactly(lengths, counts, budget)
        assert taken @ lengths == budget and (taken <= counts).all()
        assert np.abs(np.add.reduceat(taken - share * counts, np.arange(0, 4999, 500))).max() < 30


def test_documents_without_id_are_drawn_one_by_one(spark):
    rows = [(None if k % 2 else k, " ".join([f"w{k}"] * 20), "s") for k in range(1000)]
    taken, sources = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.75)
    assert sources.first().target == 15_000
    assert sum(r._mix.size * r._mix.times for r in taken.collect()) == 15_000
