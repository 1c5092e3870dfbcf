"""Near-duplicate texts by weighted MinHash over five-word shingles.

A shingle weighs its count in the text times a factor that rises with its inverse
document frequency, so passages that many documents share count less.  The factor
is damped: the few rare shingles of an edit must not outweigh a text that has
many copies.  Frequencies are counted over all distinct texts in a table of
hashed slots of fixed size, small enough to send to every task however large the
corpus is.  Texts are sketched by improved
consistent weighted sampling: each sample of two texts agrees with the
probability of their weighted Jaccard similarity.  Texts that agree on all
samples of a band are candidates, and candidates are compared exactly, with
weights and without.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import corpus_table, fresh_name, saved, sent_if_small
from larder.llm.links import blocks, bucket_ties, components, local_roots
from larder.llm.words import BASE, SMALL_SLICE_BYTES, Texts, mix, powers, slices

SHINGLE = 5
BANDS, BAND_ROWS = 14, 4
SLOTS, SLOT_PART = 1 << 20, 1 << 14
BLOCK_ROWS = 512
# How much more the rarest shingle weighs than one that all texts have.
RARE_EXTRA = 0.5
# Each sample draws its random numbers from this many prepared triples, chosen by the shingle's hash.
DRAWS = 1 << 16
HASH_BITS = np.uint64(48)


def shingles(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 48-bit hash and count of each distinct shingle, in this order.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = t.count(t.doc)
    keys = []
    for size in range(1, SHINGLE + 1):
        if size == SHINGLE or (words == size).any():
            hashes, first = t.windows(size)
            doc = t.doc[first]
            fits = (words[doc] == size) | (size == SHINGLE)
            keys.append((doc[fits].astype(np.uint64) << HASH_BITS) | (hashes[fits] >> (np.uint64(64) - HASH_BITS)))
    key, count = np.unique(np.concatenate(keys), return_counts=True)
    return (key >> HASH_BITS).astype(np.int64), key & ((np.uint64(1) << HASH_BITS) - np.uint64(1)), count


def slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def rarity(docs: DataFrame) -> np.ndarray:
    """The factor of every slot, from 1 to 1 + ``RARE_EXTRA``, in step with its inverse document frequency.

    That is log(1 + texts / texts with the slot), where equal texts count as
    one: each of n copies adds an nth.
    """
    key = F.xxhash64("text")
    copies = saved(docs.groupBy(key.alias("key")).agg(F.count("*").alias("copies")))
    copied = sent_if_small(copies.where("copies > 1"))
    shares = docs.select("text").join(copied, key == copied["key"], "left").select("text", (1 / F.coalesce("copies", F.lit(1))).alias("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS)
        for batch in batches:
            start = 0
            for part in slices(batch.column(0), SMALL_SLICE_BYTES):
                share = batch.column(1).slice(start, len(part)).to_numpy()
                start += len(part)
                doc, hashes, _ = shingles(Texts(part, lower=True))
                distinct = np.unique(doc * SLOTS + slot(hashes))
                seen += np.bincount(distinct % SLOTS, share[distinct // SLOTS], SLOTS)
        yield parts(dict(enumerate(seen.reshape(-1, SLOT_PART))))

    def parts(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "part": pa.array(list(sums), pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts.as_buffer(), np.float64)
        yield parts(sums)

    layout = "part int, counts binary"
    rows = shares.mapInArrow(count, layout).repartition("part").mapInArrow(add, layout).collect()
    seen = np.zeros(SLOTS)
    for r in rows:
        seen[r.part * SLOT_PART : (r.part + 1) * SLOT_PART] = np.frombuffer(r.counts, np.float64)
    texts = max(copies.count(), 1)
    return (1 + RARE_EXTRA * np.log1p(texts / np.maximum(np.rint(seen), 1)) / np.log1p(texts)).astype(np.float32)


class Sampler:
    """Consistent weighted samples of texts, the same in every task."""

    def __init__(self, samples: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.r = rng.gamma(2, 1, DRAWS).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, DRAWS)).astype(np.float32)
        self.beta = rng.random(DRAWS, np.float32)
        self.one_by_r = 1 / self.r
        self.turns = rng.integers(1 << 62, size=samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def samples(self, doc: np.ndarray, hashes: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
        """One row of samples per text that has shingles."""
        starts = np.flatnonzero(np.diff(doc, prepend=-1))
        lengths = np.diff(starts, append=len(doc))
        out = np.empty((len(starts), len(self.turns)), np.uint64)
        for k, turn in enumerate(self.turns):
            draw = ((hashes * turn) >> np.uint64(48)).astype(np.int32)
            r, beta = self.r[draw], self.beta[draw]
            step = np.floor(log_weight * self.one_by_r[draw] + beta)
            order = self.log_c[draw] - r * (step - beta + 1)
            hit = np.flatnonzero(order == np.repeat(np.minimum.reduceat(order, starts), lengths))
            first = hit[np.flatnonzero(np.diff(doc[hit], prepend=-1))]
            out[:, k] = mix(hashes[first] + (step[first].astype(np.int64).astype(np.uint64) << HASH_BITS))
        return out


def sketch_column(factor):
    """``same``, a hash of the text's words in order, and ``bands``, both null for a text without words."""

    @F.arrow_udf("struct<same: bigint, bands: array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sampler, out = Sampler(BANDS * BAND_ROWS), []
        salt = np.arange(1, BANDS + 1, dtype=np.uint64)
        for part in slices(texts, SMALL_SLICE_BYTES):
            t = Texts(part, lower=True)
            same, bands = np.zeros(t.n, np.uint64), np.zeros((t.n, BANDS), np.uint64)
            doc, hashes, count = shingles(t)
            if len(doc):
                starts = np.flatnonzero(np.diff(t.doc, prepend=-1))
                place = np.arange(len(t.doc)) - np.repeat(starts, np.diff(starts, append=len(t.doc)))
                sums = np.add.reduceat(t.word_hashes() * powers(len(place))[0][place], starts)
                same[t.doc[starts]] = mix(sums)
                samples = sampler.samples(doc, hashes, np.log(count * factor.value[slot(hashes)]))
                row = samples.reshape(-1, BANDS, BAND_ROWS)
                key = np.broadcast_to(salt, row.shape[:2])
                for k in range(BAND_ROWS):
                    key = mix(key * BASE + row[:, :, k])
                bands[t.doc[starts]] = key
            empty = t.count(t.doc) == 0
            flat = pa.array(bands.view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, (t.n + 1) * BANDS, BANDS, dtype=np.int32)), flat)
            out.append(pa.StructArray.from_arrays([pa.array(same.view(np.int64)), lists], ["same", "bands"], mask=pa.array(empty)))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("same", pa.int64()), ("bands", pa.list_(pa.int64()))]))

    return sketch("text")


def similar(texts: list[str], factor: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of texts have a Jaccard similarity of ``threshold`` or more, weighted or plain.

    The k-th occurrence of a shingle is a feature of its own, so the smaller
    weights of two texts add up to the weight of the features they share.
    """
    t = Texts(pa.array(texts, pa.large_string()), lower=True)
    doc, hashes, count = shingles(t)
    weight = factor[slot(hashes)].astype(np.float64)
    totals = np.bincount(doc, weight * count, t.n), np.bincount(doc, count, t.n)
    start = np.cumsum(count) - count
    nth = np.arange(count.sum()) - np.repeat(start, count)
    doc, weight = np.repeat(doc, count), np.repeat(weight, count)
    _, feature, times = np.unique(mix(np.repeat(hashes, count) + nth.astype(np.uint64) * BASE), return_inverse=True, return_counts=True)
    shared = times[feature] > 1
    doc, weight = doc[shared], weight[shared]
    _, feature = np.unique(feature[shared], return_inverse=True)
    order = np.argsort(feature, kind="stable")
    doc, weight, feature = doc[order], np.sqrt(weight[order]), feature[order]
    common = np.zeros((2, t.n, t.n))
    width = 4096
    for low in range(0, int(feature[-1]) + 1 if len(feature) else 0, width):
        a, b = np.searchsorted(feature, [low, low + width])
        table = np.zeros((t.n, min(width, int(feature[-1]) + 1 - low)), np.float32)
        for k, value in enumerate((weight[a:b], 1)):
            table[doc[a:b], feature[a:b] - low] = value
            common[k] += table @ table.T
    weighted, plain = (c >= (threshold - 1e-6) * (total[:, None] + total[None, :] - c) for c, total in zip(common, totals))
    return weighted | plain


def near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_hash, component_id, kept.

    Documents are in one component when links of at least ``threshold``
    connect them; ``component_id`` is its smallest doc_id, and that document is
    kept.  Letter case and white space do not count.  A text without words,
    null included, links with nothing and is kept.  Repeated rows get equal
    rows; ``text_hash`` tells apart different texts of one doc_id.
    """
    factors = rarity(docs)
    factor = docs.sparkSession.sparkContext.broadcast(factors)
    text_hash = F.xxhash64("text").alias("text_hash")
    rows = saved(docs.select("doc_id", text_hash, sketch_column(factor).alias("s")).select("doc_id", "text_hash", "s.*"))
    who = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    classes = saved(rows.where("same IS NOT NULL").groupBy(F.col("same").alias("id")).agg(F.min(who).alias("first"), F.first("bands").alias("bands")))
    groups = saved(components(bucket_ties(classes.select(F.explode("bands").alias("band"), "id"), ["band"])))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[local_roots(similar(block["text"].tolist(), factor.value, threshold))]})

    wanted = saved(groups.join(classes, "id").select("id", F.col("first.doc_id").alias("doc_id"), F.col("first.text_hash").alias("text_hash")))
    hashed = docs.select("doc_id", text_hash, "text")
    same = hashed["doc_id"].eqNullSafe(wanted["doc_id"]) & (hashed["text_hash"] == wanted["text_hash"])
    texts = hashed.join(sent_if_small(wanted), same).dropDuplicates(["id"]).select("id", "text")
    links = blocks(groups, BLOCK_ROWS).join(texts, "id").groupBy("component", "x", "y").applyInPandas(compare, "a long, b long")
    joined = saved(components(links))
    members = classes.select("id", "first").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    members = saved(members)
    lowest = members.groupBy("component").agg(F.min("first").alias("lowest"))
    verdict = members.join(lowest, "component").select(F.col("id").alias("same"), "lowest")
    return rows.join(verdict, "same", "left").select(
        "doc_id", "text_hash", F.coalesce("lowest.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("lowest").eqNullSafe(who) | F.col("lowest").isNull(), F.lit(True)).alias("kept"))


def keep_one_copy(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each group of near copies, with its columns as they came; repeated rows go too."""
    key = fresh_name(docs, "_text_hash")
    kept = near_copies(docs.select("doc_id", "text"), threshold).where("kept").groupBy("doc_id", "text_hash").agg(F.count("*").alias("rows"))
    kept, hashed = saved(kept), docs.withColumn(key, F.xxhash64("text"))

    def found(wanted: DataFrame) -> DataFrame:
        wanted = wanted.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        same = hashed["doc_id"].eqNullSafe(wanted["_id"]) & (hashed[key] == wanted["_hash"])
        return hashed.join(sent_if_small(wanted), same, "left_semi")

    # Only the texts of repeated rows are shuffled.
    repeated = found(kept.where("rows > 1")).dropDuplicates(["doc_id", key])
    return found(kept.where("rows = 1")).unionByName(repeated).drop(key)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies each document belongs to, and which document of it stays."""
    return near_copies(corpus_table(spark, root, "documents").select("doc_id", "text")).drop("text_hash")
