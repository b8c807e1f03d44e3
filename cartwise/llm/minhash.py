"""Shingle sets and their MinHash signatures for the texts of an Arrow batch.

A text's set holds the hashes of its runs of five words (of all its words, if fewer).
One permutation serves the whole signature: every shingle falls into one bin and each
bin keeps its smallest hash. Empty bins borrow from a random bin that isn't empty, by a
sequence of draws that all texts share, which keeps the match probability of each bin at
the sets' similarity. Bands of neighbouring bins become the bucket keys. One byte of each
bin makes a sketch, whose share of equal bytes tells how similar two sets are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cartwise.llm.words import mix, run_starts, runs, split_words

SHINGLE = 5
BANDS = 40
ROWS = 6


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts together, and the bounds between texts."""
    words = split_words(texts)
    counts = np.diff(words.bounds)
    starts = run_starts(words.bounds, size)
    values = runs(words.hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [runs(words.hashes[words.bounds[i]:words.bounds[i + 1]], int(counts[i]))
                 for i in short]
        values, owner = np.concatenate([values, *whole]), np.concatenate([owner, short])
    order = np.argsort(values)
    order = order[np.argsort(owner[order].astype(np.int32), kind="stable")]
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, equal for equal sets."""
    sums = np.append(np.uint64(0), np.cumsum(mix(values ^ np.uint64(0xA0761D6478BD642F))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _draws(bins: int, rounds: int) -> np.ndarray:
    """For each bin, the bins it borrows from, in order of trial."""
    return np.random.default_rng(7).integers(0, bins, (rounds, bins))


def signatures(values: np.ndarray, bounds: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """Smallest hash of every set in each bin; sets must not be empty."""
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    place = owner * bins + (mix(values * np.uint64(0xE7037ED1A0B428DB)) %
                            np.uint64(bins)).astype(np.int64)
    signature = np.zeros(texts * bins, np.uint64)
    filled = np.zeros(texts * bins, bool)
    # Within a text the hashes ascend, so in reverse the smallest is written last.
    signature[place[::-1]] = values[::-1]
    filled[place] = True
    signature, filled = signature.reshape(texts, bins), filled.reshape(texts, bins)
    text, empty = np.nonzero(~filled)
    for source in _draws(bins, 64 * bins):
        if len(text) == 0:
            break
        found = filled[text, source[empty]]
        signature[text[found], empty[found]] = signature[text[found], source[empty[found]]]
        text, empty = text[~found], empty[~found]
    return signature


def sketches(signature: np.ndarray) -> np.ndarray:
    """One byte per bin."""
    return (mix(signature) >> np.uint64(56)).astype(np.uint8)


def band_keys(signature: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """Bucket keys of every set, one column per band of ``rows`` bins."""
    bands = signature.shape[1] // rows
    keys = np.zeros((len(signature), bands), np.uint64)
    for row in range(rows):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, row::rows]
    return mix(keys + np.arange(bands, dtype=np.uint64))
