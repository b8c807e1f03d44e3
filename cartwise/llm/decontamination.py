"""Benchmark decontamination by greedy string tiling.

A document leaks a test item if tiles, runs of words that both hold, cover a large share of
the item. Tiles may stand in any order, so a passage with its sentences moved around is
found as well. A running Karp-Rabin hash over windows of words finds matches; the longest are
marked first, and marked words take no further part.

Only documents and items that share a seed, a run of MIN_TILE words, are compared. The test
items go to every task in blocks of bounded size, so the documents are never shuffled.

Defined results: a null or blank text leaks nothing; test items shorter than MIN_TILE words
can't be told from chance and are never found; repeated items are reported each; rows with
null or repeated ``doc_id`` are searched like any other; empty tables give no leaks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.words import run_starts, runs, split_words, text_slices

MIN_TILE = 5
# Share of a test item's words that a leaking document covers.
MIN_COVERAGE = 0.5
# Characters of test items that are sent to the tasks at once.
BLOCK_CHARS = 16_000_000

LEAKS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("coverage", T.DoubleType()),
]))


@dataclass
class Items:
    """Test items of one block, with the item that each seed belongs to."""

    ids: list[str | None]
    words: list[np.ndarray]
    seeds: np.ndarray   # sorted
    owners: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list) -> Items:
        words = split_words(pa.array(texts, pa.string()))
        starts = run_starts(words.bounds, MIN_TILE)
        seeds = runs(words.hashes, MIN_TILE)[starts] if len(starts) else np.zeros(0, np.uint64)
        order = np.argsort(seeds, kind="stable")
        return cls([None if i is None else str(i) for i in ids],
                   np.split(words.hashes, words.bounds[1:-1]),
                   seeds[order], words.text_of[starts][order])

    def candidates(self, seeds: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Distinct (document, item) pairs that share a seed."""
        low = np.searchsorted(self.seeds, seeds)
        count = np.searchsorted(self.seeds, seeds, side="right") - low
        hit = np.flatnonzero(count)
        low, count = low[hit], count[hit]
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        pairs = np.stack([np.repeat(documents[hit], count),
                          self.owners[np.repeat(low, count) + place]], axis=1)
        return np.unique(pairs, axis=0)


def tiled_words(document: np.ndarray, item: np.ndarray, shortest: int = MIN_TILE) -> int:
    """Words of ``item`` that tiles of ``shortest`` words or more cover in ``document``."""
    in_document, in_item = np.zeros(len(document), bool), np.zeros(len(item), bool)
    length = len(item)
    while length >= shortest:
        windows = runs(document, length)
        order = np.argsort(windows, kind="stable")
        marked = False
        for start, key in enumerate(runs(item, length)):
            if in_item[start:start + length].any():
                continue
            low = np.searchsorted(windows, key, sorter=order)
            high = np.searchsorted(windows, key, side="right", sorter=order)
            for at in order[low:high]:
                if not in_document[at:at + length].any():
                    in_document[at:at + length] = in_item[start:start + length] = True
                    marked = True
                    break
        if in_item.all():
            break
        # A longer match would have been marked before, so only shorter ones are left.
        length = min(length - 1, _longest_gap(in_item) if marked else length)
    return int(in_item.sum())


def _longest_gap(marks: np.ndarray) -> int:
    edges = np.flatnonzero(np.concatenate([[True], marks, [True]]))
    return int(np.diff(edges).max()) - 1


def _in_shared_seeds(words: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of the words lie in a run of MIN_TILE that ``other`` has too."""
    seeds = np.isin(runs(words, MIN_TILE), runs(other, MIN_TILE))
    inside = np.zeros(len(words), bool)
    for shift in range(MIN_TILE):
        inside[shift:shift + len(seeds)] |= seeds
    return inside


def _neighbourhood(document: np.ndarray, item: np.ndarray) -> np.ndarray:
    """The document's words inside shared seeds; a gap becomes one word that nothing equals."""
    inside = _in_shared_seeds(document, item)
    border = ~inside & np.append(True, inside[:-1])
    return np.where(inside, document, np.uint64(0))[inside | border]


def add_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE
              ) -> DataFrame:
    """Add ``leaks`` to ``docs``: the test items that each document covers, and how far.

    ``benchmark`` has ``item_id`` and ``text``; all columns of ``docs`` stay.
    """
    items = benchmark.select("item_id", F.col("text").cast("string")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    names = [name for name in docs.columns if name != "leaks"]
    docs = docs.select(*names).withColumn("text", F.col("text").cast("string")) \
        .withColumn("leaks", F.array().cast(LEAKS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        docs = _add_block(docs, Items.of([r[0] for r in rows], [r[1] for r in rows]), min_coverage)
    return docs


def _add_block(docs: DataFrame, items: Items, min_coverage: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                found = find_leaks(rows.column("text"), shared.value, min_coverage)
                place, old = rows.schema.get_field_index("leaks"), rows.column("leaks")
                if found:
                    old = pa.array([leaks.as_py() + found.get(i, []) for i, leaks in
                                    enumerate(old)], old.type)
                yield rows.set_column(place, rows.schema.field(place), old)

    return docs.mapInArrow(search, docs.schema)


def find_leaks(texts: pa.Array, items: Items, min_coverage: float = MIN_COVERAGE
               ) -> dict[int, list[dict]]:
    """Leaks of the texts that have any, by their position."""
    words = split_words(texts)
    starts = run_starts(words.bounds, MIN_TILE)
    found: dict[int, list[dict]] = {}
    if len(starts) == 0 or len(items.seeds) == 0:
        return found
    seeds = runs(words.hashes, MIN_TILE)[starts]
    for text, item in items.candidates(seeds, words.text_of[starts]):
        document = words.hashes[words.bounds[text]:words.bounds[text + 1]]
        tested = items.words[item]
        # Tiles lie in shared seeds, so what these cover of the item is the most tiles can.
        if _in_shared_seeds(tested, document).mean() < min_coverage:
            continue
        coverage = tiled_words(_neighbourhood(document, tested), tested) / len(tested)
        if coverage >= min_coverage:
            found.setdefault(int(text), []).append(
                {"item_id": items.ids[item], "coverage": coverage})
    return found
