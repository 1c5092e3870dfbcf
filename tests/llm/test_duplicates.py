"""Near copies of texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
from near_texts import near_texts

from larder.llm import links, text_dedup, vector_dedup


def plain_groups(n: int, linked) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_cycles(spark):
    pairs = [(k + 1, k) for k in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r.id: r.component for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(1, 31)} | {k: 100 for k in range(100, 140)} | {200: 200, 201: 200, 202: 200}
    assert links.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_blocks_bring_every_pair_of_a_group_together(spark):
    groups = spark.range(40).selectExpr("id", "0L AS component")
    rows = links.blocks(groups, 7).collect()
    met = {(a.id, b.id) for a in rows for b in rows if (a.x, a.y) == (b.x, b.y) and {a.part, b.part} == {a.x, a.y}}
    assert len(met) == 40 * 40


def test_text_groups_equal_all_pairs(spark):
    texts = near_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(zip(*[t.split()[k:] for k in range(5)])) for t in texts]
    want = plain_groups(len(texts), lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    got = {r.doc_id: r for r in text_dedup.near_copies(docs).collect()}
    assert [got[k].component_id for k in range(len(texts))] == want
    assert [got[k].kept for k in range(len(texts))] == [k == w for k, w in enumerate(want)]


def test_edited_copies_of_a_third_of_all_rows_are_one_group(spark):
    # Invented texts: 100 copies of one, each with two words of its own, among 200 others.
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("aeioumnrst"), 7))
    base = [word() for _ in range(200)]
    texts = []
    for _ in range(100):
        copy = list(base)
        for k in rng.choice(200, 2, replace=False):
            copy[k] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(60)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in text_dedup.near_copies(docs).collect()}
    assert got == {k: 0 if k < 100 else k for k in range(300)}


def test_exact_copies_do_not_change_the_weights(spark):
    texts = near_texts()
    once, often = (spark.createDataFrame([(t,) for t in x], "text string") for x in (texts, texts + texts[:3] * 40))
    assert np.array_equal(text_dedup.rarity(once), text_dedup.rarity(often))


def test_one_copy_stays_of_odd_rows(odd_docs, no_docs):
    kept = text_dedup.keep_one_copy(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 12, 13] and None in ids
    assert text_dedup.keep_one_copy(no_docs).count() == 0


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    x = np.repeat(centres, 8, axis=0) + 0.12 * rng.standard_normal((96, 16))
    x[95] = x[94]
    labels = [k // 8 % 3 for k in range(96)]
    bad = [(96, [0.0] * 16, 1), (97, None, 1), (98, [float("nan")] * 16, 1), (99, x[0].tolist(), None), (100, [], 1), (101, [1.0, None], 1)]
    rows = [(k, v.tolist(), lab) for k, (v, lab) in enumerate(zip(x, labels))] + bad
    got = {r.vec_id: r for r in vector_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(96, dtype=bool)
    assert [got[k].n_links for k in range(96)] == linked.sum(axis=1).tolist()
    assert [got[k].component_id for k in range(96)] == plain_groups(96, lambda a, b: linked[a, b])
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(96, 102))


def test_short_vectors_lose_no_links(spark):
    rng = np.random.default_rng(9)
    vectors = [rng.standard_normal(size) for size in (1, 2, 3, 8, 15) for _ in range(60)]
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    got = {r.vec_id: r.n_links for r in vector_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = [v / np.linalg.norm(v) for v in vectors]
    close = lambda a, b: a != b and (a - b) % 2 == 0 and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93
    assert got == {a: sum(close(a, b) for b in range(len(unit))) for a in range(len(unit))}


def test_meetings_of_small_buckets_and_crowds(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    sizes = [1, 2, 8, 9, 30, 3, 1, 8, 12]
    rows = [(bucket, 100 * bucket + k) for bucket, n in enumerate(sizes) for k in range(n)]
    got = {tuple(r) for r in vector_dedup.meetings(spark.createDataFrame(rows, "bucket long, id long").coalesce(1)).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = set()
    for bucket, n in enumerate(sizes):
        low = 100 * bucket
        want |= {(low, low + k, True) for k in range(1, n)} if n > 8 else {(low + j, low + k, False) for k in range(n) for j in range(k)}
    assert got == want


def test_unrelated_vectors_form_no_groups(spark):
    x = np.random.default_rng(10).standard_normal((10_000, 64))
    rows = spark.createDataFrame([(k, v.tolist(), "one", 64) for k, v in enumerate(x)], "id long, vector array<double>, label string, size int")
    met = vector_dedup.meetings(vector_dedup.filter_rows(rows, vector_dedup.codewords(10_000), 0.93))
    assert met.where("crowd").count() == 0


def test_vector_filters_find_pairs_at_the_limit():
    rng = np.random.default_rng(6)
    x = rng.standard_normal((256, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away = rng.standard_normal(x.shape)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    y = 0.93 * x + np.sqrt(1 - 0.93**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    found = set()
    for rotation in range(vector_dedup.ROTATIONS):
        a, b = (set(zip(*map(np.ndarray.tolist, vector_dedup.filters(v, 271, rotation)))) for v in (x, y))
        found |= {row for row, _ in a & b}
    assert len(found) >= 0.99 * len(x)


def test_vector_filters_miss_no_more_pairs_in_large_tables():
    words = vector_dedup.codewords(100_000_000)
    assert words == 5848
    x, y = vector_dedup.pairs_at(0.93, 3000, 64, seed=7)
    for rotation in range(vector_dedup.rotations(64, words, 0.93)):
        met = np.concatenate([vector_dedup.meeting(x[k : k + 128], y[k : k + 128], words, rotation) for k in range(0, len(x), 128)])
        x, y = x[~met], y[~met]
    assert len(x) <= 6
