"""Packing documents into training sequences by multiway differencing.

Each task encodes its documents and cuts full windows off long ones. What is left is
gathered in blocks, cut into short pieces and dealt to windows by Karmarkar-Karp
differencing: partial partitions, each a set of windows with their fill, are merged
two at a time, the fullest window of one with the emptiest of the other, always the
two with the largest imbalance. The result is nearly equal windows; if one of them
holds more than the capacity, the block is dealt again to one window more.

Nothing is shuffled, and a task holds one block of ids at a time.

Defined results: a null text is an empty one and holds the end id alone; rows with
null or repeated ``doc_id`` are packed like any other; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.subwords import encoder, read_tokenizer
from cartwise.llm.words import text_slices

CAPACITY = 2048
# Remainders are cut to at most this many ids, so that they can be balanced.
PIECE = 512
# Windows that one block of remainders fills.
BLOCK_WINDOWS = 256
END_ID = 1
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, input_ids array<int>")


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Deal items to ``windows`` windows with nearly equal sums; returns each item's window.

    The items start in tuples of ``windows`` consecutive sizes, one item per window.
    """
    order = np.argsort(-sizes, kind="stable")
    slots = np.full(-(-len(sizes) // windows) * windows, -1)
    slots[:len(sizes)] = order
    sums = np.where(slots >= 0, sizes[slots], 0).reshape(-1, windows)
    heap = [(-int(s[0] - s[-1]), i, s, [row]) for i, (s, row) in
            enumerate(zip(sums, slots.reshape(-1, windows)))]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        total = a + b[::-1]
        rank = np.argsort(-total, kind="stable")
        total = total[rank]
        merged = [row[rank] for row in in_a] + [row[::-1][rank] for row in in_b]
        heapq.heappush(heap, (-int(total[0] - total[-1]), i, total, merged))
    window_of = np.zeros(len(sizes), np.int64)
    for row in heap[0][3]:
        held = row >= 0
        window_of[row[held]] = np.flatnonzero(held)
    return window_of


def balanced_windows(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Window of each item, in as few near-equal windows as differencing can fill."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window_of = differencing(sizes, windows)
        if np.bincount(window_of, sizes).max() <= capacity:
            return window_of
        windows += 1


def _cut(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut ranges into nearly equal parts of at most ``size``: owner, start, length."""
    parts = -(-lengths // size)
    owner = np.repeat(np.arange(len(lengths)), parts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = place * lengths[owner] // parts[owner]
    return owner, start, (place + 1) * lengths[owner] // parts[owner] - start


class Packer:
    """Packs the documents of one task; sequence ids continue from ``sequence``."""

    def __init__(self, sequence: int, capacity: int = CAPACITY, piece: int = PIECE,
                 block_windows: int = BLOCK_WINDOWS):
        self.sequence, self.capacity, self.piece = sequence, capacity, piece
        self.block, self.rest, self.waiting = block_windows * capacity, [], 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray
            ) -> Iterator[pa.RecordBatch]:
        """Take documents with ``counts`` ids each; yields the pieces that are placed."""
        edges = np.cumsum(counts) - counts
        full = counts // self.capacity
        doc = np.repeat(np.arange(len(counts)), full)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * self.capacity
        if len(doc):
            yield self._rows(doc_ids, ids, edges, counts, doc, start,
                             np.full(len(doc), self.capacity), np.arange(len(doc)))
        done = full * self.capacity
        left = np.flatnonzero(counts > done)
        for rows in np.split(left, np.flatnonzero(np.diff(
                (self.waiting + np.cumsum((counts - done)[left])) // self.block)) + 1):
            if len(rows) == 0:
                continue
            size = int((counts - done)[rows].sum())
            kept = np.concatenate([ids[edges[r] + done[r]:edges[r] + counts[r]] for r in rows])
            self.rest.append((doc_ids.take(pa.array(rows)), kept, counts[rows], done[rows]))
            self.waiting += size
            if self.waiting >= self.block:
                yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Place the remainders gathered so far."""
        if not self.rest:
            return
        doc_ids = pa.concat_arrays([r[0] for r in self.rest])
        ids, counts, done = (np.concatenate([r[i] for r in self.rest]) for i in (1, 2, 3))
        self.rest, self.waiting = [], 0
        left = counts - done
        doc, start, length = _cut(left, self.piece)
        yield self._rows(doc_ids, ids, np.cumsum(left) - left - done, counts, doc,
                         start + done[doc], length, balanced_windows(length, self.capacity))

    def _rows(self, doc_ids: pa.Array, ids: np.ndarray, edges: np.ndarray, counts: np.ndarray,
              doc: np.ndarray, start: np.ndarray, length: np.ndarray, window: np.ndarray
              ) -> pa.RecordBatch:
        """One row per piece; document d has its id number i at ``ids[edges[d] + i]``."""
        order = np.argsort(window, kind="stable")
        doc, start, length, window = doc[order], start[order], length[order], window[order]
        before = np.cumsum(length) - length
        first = np.flatnonzero(np.diff(window, prepend=-1))
        offset = before - np.repeat(before[first], np.diff(np.append(first, len(window))))
        at = edges[doc] + start
        pieces = [ids[a:a + n] for a, n in zip(at, length)]
        sums = [zlib.crc32(p.astype("<u4", copy=False)) for p in pieces]
        rows = pa.RecordBatch.from_arrays([
            doc_ids.take(pa.array(doc)), pa.array(start), pa.array(length),
            pa.array(sums, pa.int64()), pa.array(counts[doc]),
            pa.array(self.sequence + window), pa.array(offset),
            pa.ListArray.from_arrays(np.append(before, length.sum()).astype(np.int32),
                                     np.concatenate(pieces)),
        ], names=[c.split()[0] for c in SCHEMA.split(", ")])
        self.sequence += int(window[-1]) + 1
        return rows


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and place every id in exactly one sequence.

    Returns one row per piece: its document, where it starts there and how long it is, a
    checksum, its ids, and its place in a sequence of at most ``capacity`` ids.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40, capacity)
        for batch in batches:
            for rows in text_slices(batch):
                ids, counts = encoder(definition.value).encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                yield from packer.add(rows.column("doc_id"), ids, counts + 1)
        yield from packer.flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(pack, SCHEMA)
