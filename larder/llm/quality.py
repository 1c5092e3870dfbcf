"""Quality rules for documents, judged by the host they come from as well.

Each document is measured word by word and checked against a few rules.  The
failures of every rule are counted per host, and each host's failure rate is
drawn towards the rate of all hosts: a beta prior is fitted to the hosts, so a
host with three documents is judged mildly and one with a million by its own
record.  A host whose drawn rate of any rule passes the limit is dropped whole.
Elsewhere a document goes if it fails the base or the symbols rule itself.  A
doubtful one, with half the symbols allowed or words of unlikely length, as
languages without spaces have them, goes only if its host comes half way to the
limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import corpus_table, fresh_name, saved, sent_if_small
from larder.llm.words import SMALL_SLICE_BYTES, Texts, slices

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The five ``MEASURES`` of each text."""
    t = Texts(texts)
    start, end, doc = t.lines()
    written = np.concatenate([[0], np.cumsum(~t.space)])
    full = written[end] > written[start]
    start, end, doc = start[full], end[full], doc[full]
    _, first = np.unique(t.within(t.hashes(start, end), doc), return_index=True)
    windows, at = t.windows(WINDOW)
    _, which, times = np.unique(t.within(windows, t.doc[at]), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    repeated = np.zeros(len(t.doc), bool)
    for k in range(WINDOW):
        repeated[again + k] = True
    return [
        t.count(t.doc),
        t.per_doc(~t.space & (t.data & 0xC0 != 0x80)),
        t.per_doc(SYMBOLS[t.data]),
        t.count(doc) - t.count(doc[first]),
        t.count(t.doc[repeated]),
    ]


def measure_batch(texts: pa.Array) -> pa.Array:
    parts = [measure(x) for x in slices(texts, SMALL_SLICE_BYTES)]
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
    return pa.StructArray.from_arrays([pa.array(x) for x in columns], list(MEASURES))


def text_measures(text: str) -> Column:
    return F.arrow_udf(measure_batch, f"struct<{', '.join(f'{m}: bigint' for m in MEASURES)}>")(text)


def base_rule(m: Column) -> Column:
    """TRUE for under ten words, or over a fifth of the words in repeated five-word windows."""
    return (m.n_words < 10) | (100 * m.n_repeat_words > 20 * m.n_words)


def rules(m: Column) -> dict[str, Column]:
    """TRUE where a document fails: the base rule, too many symbols, or words of unlikely mean length."""
    return {
        "base": base_rule(m),
        "symbols": 10 * m.n_symbols > m.n_words,
        "lengths": (m.word_chars < 2 * m.n_words) | (m.word_chars > 12 * m.n_words),
    }


def doubtful(m: Column) -> Column:
    """TRUE for documents that their host's record decides on."""
    return (20 * m.n_symbols > m.n_words) | rules(m)["lengths"]


def beta_prior(rates: DataFrame, failed: str) -> tuple[float, float]:
    """The beta distribution whose mean and spread match the hosts' failure rates, by moments."""
    n, f = F.col("docs").cast("double"), F.col(failed).cast("double")
    total, fails, squares, spread, hosts = rates.agg(
        F.sum(n), F.sum(f), F.sum(n * n), F.sum(f * f / n), F.count("*")).first()
    if not total:
        return 1.0, 1.0
    mean = (fails + 0.5) / (total + 1.0)
    noise = mean * (1 - mean)
    free = total - squares / total - (hosts - 1)
    alike = (spread - 2 * mean * fails + mean * mean * total - noise * (hosts - 1)) / (noise * free) if free > 0 else 0.5
    strength = 1 / min(max(alike, 1e-3), 0.5) - 1
    return mean * strength, (1 - mean) * strength


def judged(docs: DataFrame, measures: str, verdict: str, limit: float = 0.5, host: str = "source") -> DataFrame:
    """``docs`` with the struct ``measures`` and the boolean ``verdict``, TRUE for documents to keep.

    A null text counts as empty and fails the base rule.  A document without
    a host is judged by the base and symbols rules alone.  Repeated rows each count and
    each get a verdict.  An empty table gives an empty table.  ``measures``
    and ``verdict`` must be new column names; see ``fresh_name``.
    """
    m = F.col(measures)
    measured = docs.withColumn(measures, text_measures("text"))
    failures = rules(m)
    counts = saved(
        measured.where(F.col(host).isNotNull())
        .select(F.col(host).alias("host"), *[x.cast("int").alias(r) for r, x in failures.items()])
        .groupBy("host")
        .agg(F.count("*").alias("docs"), *[F.sum(r).alias(r) for r in failures])
    )
    rates = []
    for rule in failures:
        a, b = beta_prior(counts, rule)
        rates.append((F.col(rule) + a) / (F.col("docs") + a + b))
    rate = F.greatest(*rates)
    # Only hosts with a bad record are joined, usually few.
    poor = sent_if_small(counts.where(rate > limit / 2).select(F.struct("host", (rate > limit).alias("whole")).alias(verdict)))
    found = F.col(verdict)
    return (
        measured.join(poor, measured[host] == poor[verdict]["host"], "left")
        .withColumn(verdict, ~failures["base"] & ~failures["symbols"] & (found.isNull() | ~(found["whole"] | doubtful(m))))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they came."""
    measures, verdict = fresh_name(docs, "_measures"), fresh_name(docs, "_kept")
    return judged(docs, measures, verdict).where(F.col(verdict)).select(*[docs[c] for c in docs.columns])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, to see what the quality filter drops and why."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "source")
    return judged(docs, "m", "kept").select(
        "doc_id", *[F.col("m")[c].alias(c) for c in MEASURES], base_rule(F.col("m")).alias("base_failed"), "kept")
