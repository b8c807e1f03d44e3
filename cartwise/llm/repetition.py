"""Quality rules on repeated text, found with a suffix array over words.

Suffixes are ranked by prefix doubling: suffixes that share their first 2^k words have
the same rank at level k. The ranks of neighbours in the final order give their longest
common prefix, and with it the maximal repeated substrings. The share of the words that
these cover, and the longest of them, decide whether a text is kept.

A task handles a few megabytes of texts at a time, in one array. Ranks start from the
text's number as well as the word, so no repeat spans two texts.

Defined results: a null or blank text has no words and fails the base rule; rows with
null or repeated ``doc_id`` are judged like any other; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.words import IS_SPACE, Words, run_starts, runs, split_words, text_slices

# Base rule: fewest words, and the largest share of words in repeated 3-word windows.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Repeated substrings count from 2 ** MIN_LEVEL words on.
MIN_LEVEL = 3
# Largest share of the words that repeated substrings may cover.
MAX_COVERED = 0.3
# Largest share of the words that one repeated substring may take.
MAX_LONGEST = 0.2

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_covered", "longest_repeat")


def _first_of_run(keys: np.ndarray) -> np.ndarray:
    """For sorted keys: index of the first entry equal to each."""
    index = np.arange(len(keys))
    return np.maximum.accumulate(np.where(np.diff(keys, prepend=keys[:1] - 1) != 0, index, 0))


def suffix_levels(words: Words) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    A rank is the place in the suffix array of the first suffix with that beginning.
    Suffixes that are already alone keep their rank and are not sorted again.
    """
    total, text = len(words.hashes), words.text_of
    keys = words.hashes ^ (text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(keys)
    first = _first_of_run(keys[order].view(np.int64))
    ranks = np.empty(total, np.int32)
    ranks[order] = first
    levels, reach = [ranks], 1
    members = order[np.bincount(first, minlength=total)[first] > 1]
    text_end = words.bounds[1:][text]
    while len(members):
        ahead = members + reach
        follow = np.where(ahead < text_end[members],
                          ranks[np.minimum(ahead, total - 1)].astype(np.int64), -1)
        keys = ranks[members].astype(np.int64) * (total + 1) + follow + 1
        order = np.argsort(keys)
        members, keys = members[order], keys[order]
        old = ranks[members]
        first = _first_of_run(keys)
        ranks = ranks.copy()
        ranks[members] = old + first - _first_of_run(old.astype(np.int64))
        levels.append(ranks)
        members = members[np.bincount(first, minlength=len(first))[first] > 1]
        reach *= 2
    return levels


def longest_repeats(words: Words, min_level: int = MIN_LEVEL) -> np.ndarray:
    """For each word, the length of the longest substring from there on that its text repeats.

    Lengths below ``2 ** min_level`` are given as 0.
    """
    longest = np.zeros(len(words.hashes), np.int64)
    levels = suffix_levels(words) if len(longest) else []
    if len(levels) <= min_level:
        return longest
    array = np.empty(len(longest), np.int64)
    array[levels[-1]] = np.arange(len(longest))
    same = levels[min_level][array[:-1]] == levels[min_level][array[1:]]
    left, right = array[:-1][same], array[1:][same]
    common = np.zeros(len(left), np.int64)
    for level in reversed(range(len(levels))):
        ranks = np.append(levels[level], -1)
        common += (ranks[np.minimum(left + common, len(longest))]
                   == ranks[np.minimum(right + common, len(longest))]).astype(np.int64) << level
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def _per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of the values between each two edges."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[edges])


def _window_words(words: Words, size: int) -> np.ndarray:
    """Mark the words inside a window of ``size`` words that its text holds twice or more."""
    starts = run_starts(words.bounds, size)
    marks = np.zeros(len(words.hashes) + 1, np.int64)
    if len(starts):
        salt = words.text_of.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        keys = runs(words.hashes, size)[starts] ^ salt[starts]
        order = np.argsort(keys)
        first = _first_of_run(keys[order].view(np.int64))
        twice = starts[order[np.bincount(first, minlength=len(first))[first] > 1]]
        np.add.at(marks, twice, 1)
        np.add.at(marks, twice + size, -1)
    return np.cumsum(marks[:-1]) > 0


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The MEASURES of every text."""
    words = split_words(texts, lower=False)
    repeats = longest_repeats(words)
    inside = np.flatnonzero(repeats)
    marks = np.zeros(len(repeats) + 1, np.int64)
    np.add.at(marks, inside, 1)
    np.add.at(marks, inside + repeats[inside], -1)
    peaks = np.zeros(len(texts), np.int64)
    np.maximum.at(peaks, words.text_of[inside], repeats[inside])
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    is_char = ((np.arange(256) & 0xC0) != 0x80) & ~IS_SPACE
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": _per_text(is_char[words.data], words.edges),
        "n_symbols": _per_text(is_symbol[words.data], words.edges),
        "n_dup_lines": np.fromiter(map(_repeated_lines, texts.to_pylist()), np.int64, len(texts)),
        "n_repeat_words": _per_text(_window_words(words, 3), words.bounds),
        "n_covered": _per_text(np.cumsum(marks[:-1]) > 0, words.bounds),
        "longest_repeat": peaks,
    }


def judge_repetition(docs: DataFrame, max_covered: float = MAX_COVERED,
                     max_longest: float = MAX_LONGEST) -> DataFrame:
    """Add the MEASURES, ``base_failed`` and ``kept`` to ``docs`` (which has ``text``)."""
    names = [name for name in docs.columns if name not in (*MEASURES, "base_failed", "kept")]
    docs = docs.select(*names).withColumn("text", F.col("text").cast("string"))

    def add_measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                for name, values in measure(rows.column("text")).items():
                    rows = rows.append_column(name, pa.array(values, pa.int64()))
                yield rows

    schema = T.StructType([*docs.schema, *(T.StructField(name, T.LongType()) for name in MEASURES)])
    n_words = F.col("n_words")
    return (
        docs.mapInArrow(add_measures, schema)
        .withColumn("base_failed", (n_words < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words))
        .withColumn("kept", ~F.col("base_failed")
                    & (F.col("n_covered") <= max_covered * n_words)
                    & (F.col("longest_repeat") <= max_longest * n_words))
    )
