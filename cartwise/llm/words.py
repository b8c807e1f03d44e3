"""Texts of an Arrow batch as NumPy arrays: word boundaries and 64-bit word hashes.

The operators on words all read a text as its runs of characters other than the
six ASCII white space characters, with A-Z in lower case. Working on the UTF-8
bytes of a whole batch at once keeps Python out of the per-word loop, and the
hashes are the same in every task, so they can be shuffled and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text that one step handles; a longer single text is a step of its own.
SLICE_BYTES = 2_000_000


@dataclass
class Words:
    """Words of several texts, one after another."""

    hashes: np.ndarray   # uint64 per word
    bounds: np.ndarray   # text i has the words bounds[i] .. bounds[i + 1]
    begin: np.ndarray    # first byte of each word in ``data``
    end: np.ndarray      # byte after each word
    data: np.ndarray     # the texts' bytes
    edges: np.ndarray    # text i has the bytes edges[i] .. edges[i + 1]

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each."""
    edges = text_bytes(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(edges, edges[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together and the edges between them; null is empty."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Find and hash the words of every text, by default with A-Z in lower case."""
    data, edges = text_bytes(texts)
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    inner = edges[:-1][edges[:-1] < len(data)]
    first[inner] = inside[inner]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(begin, edges)
    if len(begin) == 0:
        return Words(np.zeros(0, np.uint64), bounds, begin, end, data, edges)
    lengths = end - begin
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    chars = data[inside]
    chars = (LOWER[chars] if lower else chars).astype(np.uint64) + np.uint64(1)
    starts = np.cumsum(lengths) - lengths
    chars *= powers[np.arange(len(chars)) - np.repeat(starts, lengths)]
    return Words(mix(np.add.reduceat(chars, starts)), bounds, begin, end, data, edges)


def word_texts(words: Words, which: np.ndarray) -> pa.Array:
    """The words at the places ``which``, with A-Z in lower case."""
    begin = words.begin[which]
    lengths = words.end[which] - begin
    offsets = np.append(0, np.cumsum(lengths))
    chars = words.data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], lengths)]
    return pa.Array.from_buffers(pa.string(), len(which), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(LOWER[chars])])


def runs(values: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive values (order counts)."""
    count = max(0, len(values) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * _BASE + values[i:i + count]
    return mix(total)


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a run of ``length`` words lies within one text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    offset = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(bounds[:-1] - offset, counts)
