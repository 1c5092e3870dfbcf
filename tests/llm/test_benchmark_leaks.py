"""Benchmark passages in documents, against a search that tries every window at every place."""

from __future__ import annotations

import re
from random import Random

import pytest

from larder.llm import benchmark_leaks
from larder.llm.benchmark_leaks import hit_words, leaked_items, remove_leaks, with_leaks
from larder.llm.suffix_automaton import SuffixAutomaton

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    """(words, hit word numbers, item ids)."""
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        size = min(window, len(item))
        own = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in own:
                hit |= set(range(k, k + size))
                names |= {str(name)} if name is not None else set()
    return len(words), hit, sorted(names)


def made_up(rng: Random, n: int) -> str:
    return "".join(rng.choice(["a", "B", "cé", "d1", "e", "F"]) + rng.choice([" ", "-", ", ", "\n", "''"]) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    rng = Random(7)
    items = [(k, made_up(rng, rng.choice([2, 4, 6, 9, 12, 30]))) for k in range(40)] + [(41, None), (42, ""), (43, "?!"), (None, "zz yy xx ww")]
    items += [items[5], (100, items[6][1].upper())]
    docs = [(k, made_up(rng, rng.randint(0, 60)) + rng.choice([t for _, t in items if t]) + made_up(rng, 8)) for k in range(120)]
    docs += [(200, None), (201, ""), (202, " zz. YY xx\tww q"), (203, "zz yy xx w"), docs[3], (None, docs[4][1])]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("part_bytes,at_once,window", [(1 << 20, 8, 6), (100, 2, 6), (100, 100, 10)])
def test_equals_a_plain_search(tables, monkeypatch, part_bytes, at_once, window):
    monkeypatch.setattr(benchmark_leaks, "PART_BYTES", part_bytes)
    monkeypatch.setattr(benchmark_leaks, "PARTS_AT_ONCE", at_once)
    docs, items, doc_table, item_table = tables
    got = with_leaks(doc_table, item_table, window).select("doc_id", "text", "leaks.*", hit_words("leaks.spans").alias("n")).collect()
    assert len(got) == len(docs)
    for r in got:
        n, hit, names = plain(r.text, items, window)
        assert (r.n_words, r["items"], r.n) == (n, names, len(hit))
        assert {k for s in r.spans for k in range(s.start, s.start + s.length)} == hit
    assert 20 < sum(bool(r.spans) for r in got) < len(got)


def test_automaton_holds_the_longest_sequence():
    rng = Random(1)
    items = [[rng.randrange(3) for _ in range(rng.randint(1, 20))] for _ in range(12)]
    automaton = SuffixAutomaton(items, 5)
    inside = {tuple(i[a:b]) for i in items for a in range(len(i)) for b in range(a + 1, len(i) + 1)}
    text = [rng.randrange(-1, 3) for _ in range(500)]
    longest = {place: length for place, _, length in automaton.read(text)}
    for place in range(len(text)):
        assert longest.get(place, 0) == max((n for n in range(1, min(20, place + 1) + 1) if tuple(text[place + 1 - n : place + 1]) in inside), default=0)


def test_passages_are_cut_and_copies_dropped(spark, odd_docs, no_docs):
    item = "What is the largest river of the invented land of Foo?"
    docs = [(1, f"Before, it was: {item} After."), (2, item), (3, "Nothing here."), (4, None)]
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, leaks int")
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    got = {r.doc_id: r.text for r in remove_leaks(table, items, most=0.8).collect()}
    assert got == {1: "Before, it was: ? After.", 3: "Nothing here.", 4: None}
    assert remove_leaks(odd_docs, items).count() == odd_docs.count()
    assert remove_leaks(no_docs, items).columns == no_docs.columns
    assert remove_leaks(odd_docs, items.where("false")).count() == odd_docs.count()


def test_all_documents_have_a_row(spark, data_dir):
    got = leaked_items(spark, f"{data_dir}/sf0.001").collect()
    docs, items = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("documents", "benchmark"))
    texts, items = {r.doc_id: r.text for r in docs.collect()}, [(r.item_id, r.text) for r in items.collect()]
    assert len(got) == len(texts)
    for r in got:
        n, hit, names = plain(texts[r.doc_id], items, 10)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, len(hit), len(names), bool(hit))
