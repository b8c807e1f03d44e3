"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads short windows of a text's bytes from both ends and gives every position a
probability per language; a document's probabilities are the mean over all its positions. It
is trained in NumPy by backpropagation through time, on a bounded sample of labelled
documents with equal shares for all languages.

Defined results: ``und`` with score 0 if a text is null or has no letter, or if there is no
labelled text to learn from; rows with null or repeated ``doc_id`` are labelled like any
other; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import text_bytes, text_slices

WINDOW = 48
HIDDEN = 8
# Labelled documents per language, and windows from each, that the network learns from.
SAMPLE_DOCUMENTS = 256
SAMPLE_WINDOWS = 16
STEPS = 400
BATCH = 256
# Windows that prediction handles at once; their states fit the processor's cache.
CHUNK = 4096
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Weights of both directions: by byte, from the last state, and to the languages."""

    languages: list[str]
    inputs: list[np.ndarray]     # 256 x 3H: update gate, reset gate, candidate
    recurrent: list[np.ndarray]  # H x 3H
    outputs: list[np.ndarray]    # H x languages
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], hidden: int = HIDDEN, seed: int = 3) -> Network:
        random = np.random.default_rng(seed)

        def weights(rows: int, columns: int, scale: float) -> list[np.ndarray]:
            return [random.normal(0, scale, (rows, columns)).astype(np.float32) for _ in "fb"]

        return cls(languages, weights(256, 3 * hidden, 0.3),
                   weights(hidden, 3 * hidden, hidden ** -0.5),
                   weights(hidden, len(languages), 0.3), np.zeros(len(languages), np.float32))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.inputs, *self.recurrent, *self.outputs, self.bias]

    def _states(self, codes: np.ndarray, side: int) -> Iterator[tuple]:
        """For each step of one direction: position, old state, gates, candidate, new state."""
        hidden = self.recurrent[side].shape[0]
        state = np.zeros((codes.shape[1], hidden), np.float32)
        order = range(len(codes)) if side == 0 else reversed(range(len(codes)))
        for at in order:
            given = self.inputs[side][codes[at]]
            past = state @ self.recurrent[side]
            gates = _sigmoid(given[:, :2 * hidden] + past[:, :2 * hidden])
            update, reset = gates[:, :hidden], gates[:, hidden:]
            candidate = np.tanh(given[:, 2 * hidden:] + reset * past[:, 2 * hidden:])
            new = candidate + update * (state - candidate)
            yield at, state, update, reset, past[:, 2 * hidden:], candidate, new
            state = new

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities at every position of windows (positions x windows)."""
        scores = np.tile(self.bias, (*codes.shape, 1))
        for side in (0, 1):
            for at, *_, new in self._states(codes, side):
                scores[at] += new @ self.outputs[side]
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, in order of parameters."""
        steps = [list(self._states(codes, side)) for side in (0, 1)]
        scores = np.tile(self.bias, (*codes.shape, 1))
        for side in (0, 1):
            for at, *_, new in steps[side]:
                scores[at] += new @ self.outputs[side]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        error = scores / scores.sum(axis=2, keepdims=True)
        error[:, np.arange(codes.shape[1]), labels] -= 1
        error /= codes.size
        inputs, recurrent, outputs = ([np.zeros_like(w) for w in group] for group in
                                      (self.inputs, self.recurrent, self.outputs))
        for side in (0, 1):
            later = 0.0
            for at, state, update, reset, past, candidate, new in reversed(steps[side]):
                outputs[side] += new.T @ error[at]
                wrong = error[at] @ self.outputs[side].T + later
                d_candidate = wrong * (1 - update) * (1 - candidate ** 2)
                d_update = wrong * (state - candidate) * update * (1 - update)
                d_reset = d_candidate * past * reset * (1 - reset)
                np.add.at(inputs[side], codes[at],
                          np.hstack([d_update, d_reset, d_candidate]))
                through = np.hstack([d_update, d_reset, d_candidate * reset])
                recurrent[side] += state.T @ through
                later = wrong * update + through @ self.recurrent[side].T
        return [*inputs, *recurrent, *outputs, error.sum(axis=(0, 1))]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = STEPS,
          seed: int = 5) -> Network:
    """Fit a network with Adam to windows (one per row) and the number of their language."""
    network, random = Network.new(languages), np.random.default_rng(seed)
    means = [np.zeros_like(p) for p in network.parameters]
    squares = [np.zeros_like(p) for p in network.parameters]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(windows), BATCH)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, m, s in zip(network.parameters, network.gradients(windows[rows].T, labels[rows]),
                              means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return network


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts (one per row), the bytes each holds, and the text it is from.

    The last window of a text starts earlier if the text is long enough, else zeros fill it.
    """
    data, edges = text_bytes(texts)
    sizes = np.diff(edges)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    held = np.minimum(WINDOW, sizes[owner] - place * WINDOW)
    at = (edges[:-1][owner] + place * WINDOW)[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < held[:, None]
    return np.where(inside, data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else 0,
                    0).astype(np.uint8), held, owner


def predict(texts: pa.Array, network: Network) -> np.ndarray:
    """Language probabilities of every text; all zero for an empty one."""
    windows, held, owner = cut_windows(texts)
    sums = np.zeros((len(texts), len(network.languages)))
    for start in range(0, len(windows), CHUNK):
        part = slice(start, start + CHUNK)
        chances = network.probabilities(np.ascontiguousarray(windows[part].T))
        chances *= (np.arange(WINDOW)[:, None] < held[part])[:, :, None]
        np.add.at(sums, owner[part], chances.sum(axis=0))
    return sums / np.maximum(np.diff(text_bytes(texts)[1]), 1)[:, None]


def learn(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Network | None:
    """Train a network on ``sample`` documents per language of ``docs`` (text, lang).

    The sample is one text from each of ``sample`` hash buckets of every language, so finding
    it takes one aggregation, however large the corpus. Copies of a text count once.
    """
    known = docs.where("text is not null and lang is not null and length(text) > 0") \
        .select("text", "lang", F.xxhash64("lang", "text").alias("key"))
    chosen = known.groupBy("lang", F.pmod("key", F.lit(sample))).agg(F.min("key").alias("key"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                cut, held, owner = cut_windows(rows.column("text"))
                first = np.searchsorted(owner, owner)
                size = np.bincount(owner)[owner]
                place = np.arange(len(owner)) - first
                # Evenly spread over the text, its end included.
                few = np.minimum(size, SAMPLE_WINDOWS)
                spread = place * few // size != (place - 1) * few // size
                keep = np.flatnonzero(spread & ((held == WINDOW) | (size == 1)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("lang").take(pa.array(owner[keep])),
                     pa.array([cut[i].tobytes() for i in keep], pa.binary())],
                    names=["lang", "bytes"])

    found = known.join(F.broadcast(chosen.select("key")), "key") \
        .dropDuplicates(["key"]).select("text", "lang") \
        .mapInArrow(windows, "lang string, bytes binary").orderBy("lang", "bytes").toArrow()
    if found.num_rows == 0:
        return None
    languages, labels = np.unique(found["lang"].to_pylist(), return_inverse=True)
    codes = np.frombuffer(b"".join(found["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    # Equal shares: every language is drawn from as often as any other.
    counts = np.bincount(labels)
    order = np.concatenate([np.resize(np.flatnonzero(labels == i), counts.max())
                            for i in range(len(counts))])
    return train(codes[order], labels[order], languages.tolist())


def identify(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Language and score of every document, learned from the rows where ``learn_from`` holds.

    Returns all columns of ``docs`` except ``text``, with ``lang_pred`` and ``score``.
    """
    docs = docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score")]) \
        .withColumn("text", F.col("text").cast("string"))
    network = learn(docs.where(learn_from))
    if network is None:
        return docs.select(*[c for c in docs.columns if c != "text"],
                           F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for rows in text_slices(batch):
                chances = predict(rows.column("text"), shared.value)
                read = rows.column("text").is_valid().to_numpy(zero_copy_only=False)
                best = np.where(read, chances.argmax(axis=1), len(names) - 1)
                score = np.where(read, chances.max(axis=1), 0.0).clip(0, 1)
                yield rows.drop_columns(["text"]) \
                    .append_column("lang_pred", pa.array(names[best].tolist(), pa.string())) \
                    .append_column("score", pa.array(score, pa.float64()))

    others = docs.drop("text")
    schema = others.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    # A text without letters has no language, just like a null one.
    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.select(*others.columns, readable.alias("text")).mapInArrow(label, schema)
