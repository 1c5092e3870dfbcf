"""Pack token sequences of documents into windows of equal capacity with little padding.

A document longer than a window fills whole windows first.  What remains of
the documents is packed by Karmarkar-Karp differencing: every piece starts as
a partition of its own, and the two partitions with the largest imbalance are
merged again and again, the fullest windows of one with the emptiest of the
other.  The windows end up nearly equal; where the fullest still exceeds the
capacity, the packing is repeated with more windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import corpus_table
from larder.llm.tokens import ENCODED_BYTES, default_vocabulary, encoded, encoder
from larder.llm.words import slices

# Windows packed together, and how full they are to be: enough windows for an even
# result and few enough for quick merges, with room for what imbalance remains.
GROUP_WINDOWS = 256
FULL = 0.99
# Remainders are cut into pieces of at most this many tokens, as small pieces even out better.
PIECE_TOKENS = 1024
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def near_equal(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by multiway differencing.

    A partition is a row of window sums, largest first, with a node per
    window that stands for the pieces in it; merging makes new nodes with two
    children, and at the end labels pass down from the last nodes.
    """
    n = len(sizes)
    blank = n
    heap = []
    for k, size in enumerate(sizes.tolist()):
        heap.append((-size, k, None))
    heapq.heapify(heap)
    kids: list[tuple[int, np.ndarray, np.ndarray]] = []
    rows: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def opened(key: int) -> tuple[np.ndarray, np.ndarray]:
        if key >= n:
            return rows.pop(key)
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, blank)
        sums[0], nodes[0] = sizes[key], key
        return sums, nodes

    node = n + 1
    while len(heap) > 1:
        (_, a, _), (_, b, _) = heapq.heappop(heap), heapq.heappop(heap)
        (sums, left), (other, right) = opened(a), opened(b)
        sums, right = sums + other[::-1], right[::-1]
        order = np.argsort(-sums, kind="stable")
        kids.append((node, left, right))
        rows[node] = sums[order], node + order
        heapq.heappush(heap, (int(sums.min() - sums.max()), node, None))
        node += windows
    label = np.zeros(node, np.int64)
    label[opened(heap[0][1])[1]] = np.arange(windows)
    for first, left, right in reversed(kids):
        own = label[first : first + windows]
        label[left], label[right] = own, own
    return label[:n]


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, none above ``capacity``, in as few near-equal windows as that takes."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = near_equal(sizes, windows)
        over = np.bincount(window, sizes, windows).max() - capacity
        if over <= 0:
            return window
        windows += 1 + int(over * windows // (2 * capacity))


def offsets(window: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Where each piece begins in its window, the pieces of a window one after another."""
    order = np.argsort(window, kind="stable")
    before = np.cumsum(length[order]) - length[order]
    offset = np.empty(len(window), np.int64)
    offset[order] = before - before[np.searchsorted(window[order], window[order])]
    return offset


def pieces(doc_id, ids: bytes, capacity: int) -> Iterator[tuple]:
    """(doc_id, start, length, ids_crc32, doc_tokens): whole windows, then the rest in even parts."""
    total = len(ids) // 4
    whole = total - total % capacity
    cuts = list(range(0, whole + 1, capacity))
    rest = total - whole
    parts = -(-rest // PIECE_TOKENS)
    cuts += [whole + rest * k // parts for k in range(1, parts + 1)]
    for a, b in zip(cuts, cuts[1:]):
        yield doc_id, a, b - a, crc32(ids[4 * a : 4 * b]), total


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: where it begins in it, its tokens' checksum, its sequence and offset there.

    Every document is followed by ``end_id``, so an empty or null text is one
    token.  Repeated rows are packed one by one.  Each task packs its own
    documents, a group of windows at a time, so nothing is shuffled, and a
    task that runs again packs the same way.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        waiting, tokens = [], 0

        def placed(rows: list[tuple], window: np.ndarray) -> pa.RecordBatch:
            nonlocal sequence
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            columns += [pa.array(sequence + window), pa.array(offsets(window, np.array([r[2] for r in rows])))]
            sequence += int(window.max()) + 1
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECE.split(", ")])

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return placed(rows, pack(np.array([r[2] for r in rows]), capacity))

        for batch in batches:
            start = 0
            for part in slices(batch.column(1), ENCODED_BYTES):
                doc_ids, full = batch.column(0).slice(start, len(part)).to_pylist(), []
                start += len(part)
                for doc_id, ids in zip(doc_ids, encoded(part, vocabulary)):
                    for piece in pieces(doc_id, ids + end, capacity):
                        if piece[2] == capacity:
                            full.append(piece)
                            continue
                        waiting.append(piece)
                        tokens += piece[2]
                        if tokens >= FULL * GROUP_WINDOWS * capacity:
                            yield packed(waiting)
                            waiting, tokens = [], 0
                if full:
                    yield placed(full, np.arange(len(full)))
        words.forget()
        if waiting:
            yield packed(waiting)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequences of 4096 tokens that hold every document, piece by piece."""
    return pack_documents(corpus_table(spark, root, "documents"), default_vocabulary())
