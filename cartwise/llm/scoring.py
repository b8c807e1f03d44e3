"""Language-model scores of whole texts from a causal self-attention model over subwords.

The model predicts the frequency class of the next subword from the ones before it; within a
class, subwords keep the shares that they have in the training texts. It is trained in NumPy
on every window of every training text: each round takes its part of the texts, each task learns
from its own, and the mean of what the tasks learned is where the next round starts. Overlapping
windows predict each subword once, with at least HALF before it in view, in training as in scoring.
Texts are cut into subwords once and stored as ids for both.

Each distinct word of the training texts is counted and cut into subwords once. Frequent
words go to every task with their counts and subwords, in a table of bounded size. Tasks cut
the other words themselves, and their counts are joined; since each of those words is rare, no
key of that join is hot.

Defined results: a null text is an empty one, which holds its end alone; rows with null or
repeated ``doc_id`` are scored like any other; without training texts all counts are zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import stored
from cartwise.llm.subwords import SubwordEncoder, encoder, read_tokenizer
from cartwise.llm.words import split_words, text_bytes, text_slices, word_texts

HALF = 16          # subwords that a window scores, and that it sees before them
WIDTH = 8          # numbers per position
CLASSES = 32       # frequency classes to predict
OWN_INPUTS = 2000  # most frequent subwords that have an input vector of their own
# Rounds of training, windows that a step learns from, and steps that each task takes at least.
ROUNDS = 5
BATCH = 256
LEAST_STEPS = 60
# Words whose counts go to every task.
FREQUENT_WORDS = 300_000
# Classes of word counts for each doubling of the count.
COUNT_CLASSES = 16
END_WORD = np.uint64(1)
# Bytes of text, or of its subword ids, that one step handles.
STEP_BYTES = 500_000
# Rows that Spark hands to Python at a time.
BATCH_ROWS = 500
# Pieces of rare words that a Python process remembers; frequent words have a table.
REMEMBERED_PIECES = 30_000
# Word counts that a task adds up before it passes them on.
PENDING_COUNTS = 500_000
# Exponents stay within this, which 32-bit numbers can hold and add up.
LIMIT = 80
START, NOTHING = 0, 1  # input numbers of a text's start, and of no subword at all


@dataclass
class Vocabulary:
    """Input number, class and share within the class (log10) of every subword id."""

    inputs: np.ndarray
    classes: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Vocabulary:
        """Classes of nearly equal frequency, from the commonest subword to the rarest."""
        smooth = counts + 0.5
        order = np.argsort(-smooth, kind="stable")
        passed = np.cumsum(smooth[order]) - smooth[order]
        classes = np.empty(len(counts), np.int64)
        classes[order] = np.minimum(passed * CLASSES / smooth.sum(), CLASSES - 1).astype(np.int64)
        inputs = np.empty(len(counts), np.int64)
        inputs[order] = np.arange(len(counts)) + 2
        inputs = np.where(inputs < OWN_INPUTS + 2, inputs, OWN_INPUTS + 2 + classes)
        mass = np.bincount(classes, smooth, CLASSES)
        return cls(inputs, classes, np.log10(smooth / mass[classes]))


class Attention:
    """One layer of causal self-attention between an embedding and a class prediction."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return random.normal(0, WIDTH ** -0.5, shape).astype(np.float32)

        self.parameters = [weights(OWN_INPUTS + 2 + CLASSES, WIDTH), weights(2 * HALF, WIDTH),
                           weights(WIDTH, WIDTH), weights(WIDTH, WIDTH), weights(WIDTH, WIDTH),
                           weights(WIDTH, CLASSES), np.zeros(CLASSES, np.float32)]
        # A position sees itself and what stands before it.
        self.hidden = np.where(np.arange(2 * HALF) <= np.arange(HALF, 2 * HALF)[:, None],
                               0, -1e9).astype(np.float32)

    def forward(self, inputs: np.ndarray) -> tuple:
        """Class probabilities for the second half of each window, and what led to them."""
        embed, place, query, key, value, out, bias = self.parameters
        x = embed[inputs] + place
        late = x[:, HALF:]
        q, k, v = (np.tensordot(part, by, 1) for part, by in ((late, query), (x, key), (x, value)))
        weights = q @ k.transpose(0, 2, 1)
        weights += self.hidden
        weights += np.where(inputs == NOTHING, np.float32(-1e9), np.float32(0))[:, None, :]
        weights -= weights.max(axis=2, keepdims=True)
        np.exp(weights, out=weights)
        weights /= weights.sum(axis=2, keepdims=True)
        state = late + weights @ v
        scores = np.tensordot(state, out, 1) + bias
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores, state, weights, x, q, k, v

    def class_logs(self, blocks: Blocks, chunk: int = 256) -> np.ndarray:
        """Log10 probability of the classes in each block; 0 in a text's leading block.

        The same as ``forward``, but overlapping windows share the products of their inputs.
        """
        embed, place, query, key, value, out, bias = self.parameters
        parts = np.hstack([np.eye(WIDTH, dtype=np.float32), query, key, value])
        of_input = np.hstack([embed @ parts, np.ones((len(embed), 1), np.float32)])
        of_place = np.hstack([place @ parts, np.zeros((len(place), 1), np.float32)])
        total = np.zeros(len(blocks.inputs))
        for start in range(0, len(blocks.scored), chunk):
            at = blocks.scored[start:start + chunk]
            found = of_input[blocks.inputs[at[0] - 1:at[-1] + 1]]
            late = found[at - at[0] + 1] + of_place[HALF:]
            early = found[at - at[0], :, 2 * WIDTH:] + of_place[:HALF, 2 * WIDTH:]
            pairs = np.concatenate([early, late[:, :, 2 * WIDTH:]], axis=1)
            weights = late[:, :, WIDTH:2 * WIDTH] @ pairs[:, :, :WIDTH].transpose(0, 2, 1)
            np.clip(weights, -LIMIT, LIMIT, out=weights)
            weights += self.hidden
            weights[blocks.inputs[at - 1, 0] == NOTHING, :, :HALF] = -1e9
            np.exp(weights, out=weights)
            mixed = weights @ pairs[:, :, WIDTH:]  # its last column adds up the weights
            state = late[:, :, :WIDTH] + mixed[:, :, :WIDTH] / mixed[:, :, WIDTH:]
            classes = blocks.classes[at]
            inside = classes >= 0
            scores = state[inside] @ out + bias
            np.clip(scores, -LIMIT, LIMIT, out=scores)
            chosen = scores[np.arange(len(scores)), classes[inside]]
            np.exp(scores, out=scores)
            logs = np.zeros(classes.shape)
            logs[inside] = (chosen - np.log(scores @ np.ones(CLASSES, np.float32))) / np.log(10)
            total[at] = logs.sum(axis=1)
        return total

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy; targets below 0 don't count."""
        embed, _, query, key, value, out, _ = self.parameters
        error, state, weights, x, q, k, v = self.forward(inputs)
        row, column = np.nonzero(targets >= 0)
        error[row, column, targets[row, column]] -= 1
        error[targets < 0] = 0
        error /= np.float32(max(1, len(row)))
        d_state = np.tensordot(error, out.T, 1)
        d_weights = d_state @ v.transpose(0, 2, 1)
        d_weights -= np.einsum("nij,nij->ni", weights, d_weights)[:, :, None]
        d_weights *= weights
        d_q, d_k = d_weights @ k, d_weights.transpose(0, 2, 1) @ q
        d_v = weights.transpose(0, 2, 1) @ d_state
        d_x = np.tensordot(d_k, key.T, 1) + np.tensordot(d_v, value.T, 1)
        d_x[:, HALF:] += d_state + np.tensordot(d_q, query.T, 1)
        entries = inputs.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
        d_embed = np.bincount(entries.ravel(), d_x.ravel(), embed.size).reshape(embed.shape)
        pairs = (0, 1), (0, 1)
        return [d_embed, d_x.sum(axis=0), np.tensordot(x[:, HALF:], d_q, pairs),
                np.tensordot(x, d_k, pairs), np.tensordot(x, d_v, pairs),
                np.tensordot(state, error, pairs), error.sum(axis=(0, 1))]


class Training:
    """Fits a model to texts, step by step, with Adam."""

    def __init__(self, model: Attention):
        self.model = model
        self.random = np.random.default_rng(13)
        self.means = [np.zeros_like(p) for p in model.parameters]
        self.squares = [np.zeros_like(p) for p in model.parameters]
        self.steps = 0

    def learn(self, blocks: Blocks) -> None:
        """Learn from every window of the texts once, in random order."""
        order = self.random.permutation(blocks.scored)
        for start in range(0, len(order), BATCH):
            at = order[start:start + BATCH]
            self.step(self.model.gradients(
                np.hstack([blocks.inputs[at - 1], blocks.inputs[at]]), blocks.classes[at]))

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for p, g, m, s in zip(self.model.parameters, gradients, self.means, self.squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.01 * (m / (1 - 0.9 ** self.steps)) \
                / (np.sqrt(s / (1 - 0.99 ** self.steps)) + 1e-8)


@dataclass
class Blocks:
    """Texts laid out in blocks of HALF subwords; a window is a block and the one before it.

    A text starts with a block of nothing. Its subword p has the one before as its input.
    """

    inputs: np.ndarray   # input numbers, a block a row
    classes: np.ndarray  # classes to predict, or -1
    scored: np.ndarray   # the blocks that hold subwords
    first: np.ndarray    # first block of each text

    @classmethod
    def of(cls, ids: np.ndarray, counts: np.ndarray, words: Vocabulary) -> Blocks:
        """Lay out texts of which text i has ``counts[i]`` ids, at least one."""
        sizes = 1 - (-counts // HALF)
        first = np.cumsum(sizes) - sizes
        begin = np.cumsum(counts) - counts
        at = np.arange(len(ids)) + np.repeat((first + 1) * HALF - begin, counts)
        inputs = np.full(sizes.sum() * HALF, NOTHING, np.int32)
        inputs[at[1:]] = words.inputs[ids[:-1]]
        inputs[at[begin]] = START
        classes = np.full(len(inputs), -1, np.int32)
        classes[at] = words.classes[ids]
        scored = np.ones(sizes.sum(), bool)
        scored[first] = False
        return cls(inputs.reshape(-1, HALF), classes.reshape(-1, HALF), np.flatnonzero(scored),
                   first)


def log_probabilities(ids: np.ndarray, counts: np.ndarray, model: Attention, words: Vocabulary
                      ) -> np.ndarray:
    """Log10 probability of each text's ids."""
    blocks = Blocks.of(ids, counts, words)
    return np.add.reduceat(model.class_logs(blocks), blocks.first) \
        + np.add.reduceat(words.shares[ids], np.cumsum(counts) - counts)


def small_encoder(definition: str) -> SubwordEncoder:
    """This process's encoder for the words outside the table of frequent ones."""
    return encoder(definition, REMEMBERED_PIECES)


def word_subwords(coder: SubwordEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words together, each as it stands after a space, and their number per word.

    An empty word is a text's end, the last id of the vocabulary.
    """
    ends = pc.equal(texts, "")
    ids, counts = coder.encode(pc.if_else(ends, "", pc.binary_join_element_wise("", texts, " ")))
    ends = ends.to_numpy(zero_copy_only=False)
    ids = np.insert(ids, np.cumsum(counts)[ends], coder.tokenizer.get_vocab_size() - 1)
    return ids, counts + ends


def word_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """How often each word, by its hash, stands in ``docs``, and its subword ids.

    Each text's end counts as a word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def added(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        yield from pa.concat_tables(parts).group_by(["word", "text"], use_threads=False) \
            .aggregate([("n", "sum")]).rename_columns(["word", "text", "n"]).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        for batch in batches:
            for rows in text_slices(batch, max_bytes=STEP_BYTES):
                words = split_words(rows.column("text"))
                values, first, counts = np.unique(words.hashes, return_index=True,
                                                  return_counts=True)
                parts.append(pa.table({"word": values.view(np.int64),
                                       "text": word_texts(words, first), "n": counts}))
                parts.append(pa.table({"word": END_WORD.reshape(1).view(np.int64), "text": [""],
                                       "n": [rows.num_rows]}))
                if sum(part.num_rows for part in parts) > PENDING_COUNTS:
                    yield from added(parts)
                    parts = []
        if parts:
            yield from added(parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = word_subwords(small_encoder(shared.value), batch.column("text"))
            bounds = np.append(0, np.cumsum(counts)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"),
                 pa.ListArray.from_arrays(bounds, ids.astype(np.int32))],
                names=["word", "n", "ids"])

    return docs.select("text").mapInArrow(count, "word long, text string, n long") \
        .groupBy("word", "text").agg(F.sum("n").alias("n")) \
        .mapInArrow(cut, "word long, n long, ids array<int>")


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> tuple[Column, pa.Table]:
    """Condition for the most frequent words, ``most`` at most, and their rows of ``counts``."""
    level = F.floor(F.log2("n") * COUNT_CLASSES)
    sizes = counts.groupBy(level.alias("level")).count().toPandas() \
        .sort_values("level", ascending=False)
    fitting = sizes[sizes["count"].cumsum() <= most]
    frequent = level >= (int(fitting["level"].min()) if len(fitting) else 1 << 30)
    return frequent, counts.where(frequent).toArrow()


def subword_counts(counts: DataFrame, size: int) -> np.ndarray:
    """How often each subword id stands in the counted words."""
    found = counts.select(F.explode("ids").alias("id"), "n") \
        .groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # one row per vocabulary entry
    total = np.zeros(size, np.int64)
    total[found["id"]] = found["n"]
    return total


@dataclass
class Coded:
    """Texts as subword ids, and what their words add up to."""

    ids: np.ndarray
    id_counts: np.ndarray    # ids of each text
    word_counts: np.ndarray  # words of each text, its end included
    logs: np.ndarray         # sum of log10(count + 0.5) over each text's frequent words
    rare: pa.Array           # hashes of each text's other words


class FrequentWords:
    """Counts and subword ids of frequent words, by which tasks read texts."""

    def __init__(self, table: pa.Table, end_id: int):
        hashes = table["word"].to_numpy().view(np.uint64)
        ids = table["ids"].combine_chunks()
        lengths = np.diff(ids.offsets.to_numpy())
        logs = np.log10(table["n"].to_numpy() + 0.5)
        starts = np.cumsum(lengths) - lengths
        ids = ids.flatten().to_numpy()
        if END_WORD not in hashes:  # no training texts
            hashes, logs = np.append(hashes, END_WORD), np.append(logs, np.log10(0.5))
            starts, lengths = np.append(starts, len(ids)), np.append(lengths, 1)
            ids = np.append(ids, end_id)
        order = np.argsort(hashes)
        self.hashes, self.logs = hashes[order], logs[order]
        self.starts, self.lengths = starts[order].astype(np.int32), lengths[order].astype(np.int32)
        self.ids = ids.astype(np.int32)

    def read(self, texts: pa.Array, coder: SubwordEncoder) -> Coded:
        """Cut texts into subwords; words outside the table are cut here, once each."""
        words = split_words(texts)
        place = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        other = np.flatnonzero(self.hashes[place] != words.hashes)
        _, first, entry = np.unique(words.hashes[other], return_index=True, return_inverse=True)
        more, lengths = word_subwords(coder, word_texts(words, other[first]))
        place[other] = len(self.hashes) + entry
        place = np.insert(place, words.bounds[1:], np.searchsorted(self.hashes, END_WORD))
        bounds = words.bounds + np.arange(len(words.bounds))

        starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)[place]
        sizes = np.append(self.lengths, lengths)[place]
        before = np.append(0, np.cumsum(sizes))
        at = np.arange(before[-1]) + np.repeat(starts - before[:-1], sizes)
        logs = np.append(self.logs, np.zeros(len(lengths)))[place]
        return Coded(np.append(self.ids, more)[at], np.diff(before[bounds]), np.diff(bounds),
                     np.add.reduceat(logs, bounds[:-1]),
                     pa.ListArray.from_arrays(
                         np.searchsorted(other, words.bounds).astype(np.int32),
                         words.hashes[other].view(np.int64)))


def id_type(tokenizer: str) -> np.dtype:
    """The smallest number type that holds every subword id."""
    return np.min_scalar_type(small_encoder(tokenizer).tokenizer.get_vocab_size() - 1)


def coded_texts(docs: DataFrame, tokenizer: Broadcast, frequent: Broadcast) -> DataFrame:
    """All texts as subword ids, with what their words add up to.

    The ids of a text are the bytes of an array of :func:`id_type`, which Spark passes on as
    they are.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = id_type(tokenizer.value)
        for batch in batches:
            for rows in text_slices(batch, max_bytes=STEP_BYTES):
                coded = frequent.value.read(rows.column("text"), small_encoder(tokenizer.value))
                bounds = np.append(0, np.cumsum(coded.id_counts)) * kind.itemsize
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), rows.column("held_out"), pa.array(coded.word_counts),
                    pa.array(coded.logs), coded.rare,
                    pa.Array.from_buffers(pa.binary(), rows.num_rows, [
                        None, pa.py_buffer(bounds.astype(np.int32)),
                        pa.py_buffer(coded.ids.astype(kind))]),
                ], names=["doc_id", "held_out", "n_tokens", "logs", "rare", "ids"])

    return docs.mapInArrow(read, "doc_id long, held_out boolean, n_tokens long, logs double, "
                                 "rare array<long>, ids binary") \
        .withColumn("row", F.monotonically_increasing_id())


def id_slices(batches: Iterator[pa.RecordBatch], kind: np.dtype
              ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of coded texts of about STEP_BYTES: their rows, ids, and ids per text."""
    for batch in batches:
        for rows in text_slices(batch, "ids", STEP_BYTES):
            data, edges = text_bytes(rows.column("ids"))
            yield rows, data.view(kind), np.diff(edges) // kind.itemsize


def fit(coded: DataFrame, vocabulary: Broadcast, kind: np.dtype) -> Attention:
    """Train the model on all windows of the texts in ``coded`` (row, ids)."""
    model = Attention()
    shapes = [p.shape for p in model.parameters]
    edges = np.cumsum([p.size for p in model.parameters])[:-1]

    def learned(rows: DataFrame, start: list[np.ndarray]) -> DataFrame:
        """Parameters after each task learned from its windows, averaged by their number."""
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = Attention(), 0
            own.parameters = [p.copy() for p in start]
            training = Training(own)
            for _, ids, counts in id_slices(batches, kind):
                blocks = Blocks.of(ids, counts, vocabulary.value)
                training.learn(blocks)
                seen += len(blocks.scored)
            if seen:
                while training.steps < LEAST_STEPS:
                    training.learn(blocks)
                flat = np.concatenate([p.ravel() for p in own.parameters]).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat))), pa.array(flat * seen),
                     pa.array(np.full(len(flat), seen))], names=["place", "total", "seen"])

        return rows.mapInArrow(learn, "place long, total double, seen long").groupBy("place") \
            .agg((F.sum("total") / F.sum("seen")).alias("mean"))

    for number in range(ROUNDS):
        texts = coded.where(F.col("row") % ROUNDS == number).select("ids")
        mean = learned(texts, model.parameters).orderBy("place").toArrow()["mean"].to_numpy()
        if len(mean):
            model.parameters = [part.reshape(shape).astype(np.float32) for part, shape in
                                zip(np.split(mean, edges), shapes)]
    return model


def score_texts(docs: DataFrame, held_out: Column, tokenizer: str) -> DataFrame:
    """Score all texts of ``docs`` (doc_id, text), learning from those not held out."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       held_out.alias("held_out"))
    counts = stored(word_counts(docs.where("not held_out"), tokenizer), "word_counts", BATCH_ROWS)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_frequent, table = frequent_words(counts)
    definition = read_tokenizer(tokenizer)
    size, kind = small_encoder(definition).tokenizer.get_vocab_size(), id_type(definition)
    send = docs.sparkSession.sparkContext.broadcast
    coder, frequent = send(definition), send(FrequentWords(table, size - 1))
    coded = stored(coded_texts(docs, coder, frequent), "coded_texts", BATCH_ROWS)
    vocabulary = send(Vocabulary.of(subword_counts(counts, size)))
    model = send(fit(coded.where("not held_out"), vocabulary, kind))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, id_counts in id_slices(batches, kind):
            scores = log_probabilities(ids, id_counts, model.value, vocabulary.value)
            yield rows.drop_columns("ids").append_column("score", pa.array(scores))

    scored = stored(coded.select("row", "doc_id", "held_out", "n_tokens", "logs", "ids").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, logs double, "
               "score double"), "scored_texts", BATCH_ROWS)
    for shared in (coder, frequent, vocabulary, model):
        shared.destroy()
    rare = (coded.select("row", F.explode("rare").alias("word"))
            .join(counts.where(~is_frequent).select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count_if(F.col("n").isNull()).alias("unknown"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs")))
    norm = F.log10(F.lit(total + 0.5 * (distinct + 1)))
    known = F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) if total else F.lit(0).cast("long")
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * norm)
        .alias("base_score"), "score")
