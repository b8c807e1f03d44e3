"""SimHash near duplicates: documents whose 64-bit fingerprints differ in four bits or fewer.

1. Every text gets a fingerprint: each bit is the majority vote of its shingles' hashes.
   Equal fingerprints become one node, so that copies cost nothing later.
2. Fingerprints four bits apart agree in at least one of five runs of leading bits. So each is
   turned five times, to have another run in front, and the nodes are sorted by the Gray rank
   of the turned bits. Neighbours in that order share many bits.
3. Each task puts an index over its stretch of the order (``new_links``): groups of neighbours
   carry the bits that all of them share, in several levels. The search compares groups from
   the top and leaves out all pairs below two groups that already differ too much.
4. Where a stretch ends within nodes that share their leading bits, the stretches are searched
   against each other, apart from nodes that are known to be connected by then.

No link is lost, and no task holds more than two stretches. Families of near copies, however
large, are connected within their stretches and need no comparison of all their pairs.

Defined results: a text without words has the fingerprint zero and links like any other; rows
with a null ``doc_id`` have a fingerprint but no component; rows that share a ``doc_id`` are
judged one by one; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartwise.llm.components import connected_components
from cartwise.llm.storage import stored
from cartwise.llm.words import LOWER, run_starts, split_words, text_slices

SHINGLE, SEED = 4, 42
MAX_BITS = 4
TURNS = MAX_BITS + 1
LEAD_BITS = 64 // TURNS
# Nodes of a stretch, nodes or groups that a group of the index joins, and pairs per step.
STRETCH, FAN, STEP = 4096, 8, 4096


def text_fingerprints(texts: pa.Array) -> np.ndarray:
    """Fingerprints of all texts; each holds the bits set in over half its shingles' hashes."""
    words = split_words(texts)
    # The words again, now one space apart, so that every shingle is a slice of these bytes.
    held = np.zeros(len(words.data) + 1, bool)
    marks = np.zeros(len(words.data) + 1, np.int8)
    marks[words.begin] += 1
    marks[words.end] -= 1
    inside = np.cumsum(marks, dtype=np.int8).astype(bool)
    held[inside] = held[words.end] = True
    data = np.where(inside[:-1], LOWER[words.data], 0x20)[held[:-1]].astype(np.uint8).tobytes()
    place = np.cumsum(held) - held
    counts = np.diff(words.bounds)
    first = run_starts(words.bounds, SHINGLE)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    owner = np.append(np.repeat(np.arange(len(counts)), np.maximum(counts - SHINGLE + 1, 0)), short)
    starts = place[words.begin[np.append(first, words.bounds[short])]]
    ends = place[words.end[np.append(first + SHINGLE, words.bounds[short + 1]) - 1] - 1] + 1
    hashes = np.fromiter((xxh64_intdigest(data[a:b], SEED)
                          for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
    order = np.argsort(owner, kind="stable")
    shingles = np.bincount(owner, minlength=len(counts))
    result = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        bits = np.unpackbits(hashes[order].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        edges = (np.cumsum(shingles) - shingles)[some]
        votes = np.add.reduceat(bits, edges, axis=0, dtype=np.int32)
        result[some] = np.packbits(2 * votes > shingles[some, None], axis=1).view(">u8").ravel()
    return result


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document, as a signed number."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"),
                     pa.array(text_fingerprints(rows.column("text")).view(np.int64))],
                    names=["doc_id", "node"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(sign, "doc_id long, node long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def turned(nodes: DataFrame) -> DataFrame:
    """Each node once per turn, with its Gray rank and the bucket of its leading bits."""
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("node").to_numpy().view(np.uint64)
            for number in range(TURNS):
                left = np.uint64(number * LEAD_BITS)
                ranks = gray_rank((codes << left) | (codes >> (np.uint64(64) - left) if left
                                                     else np.uint64(0)))
                buckets = (ranks >> np.uint64(64 - LEAD_BITS)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(buckets + (number << LEAD_BITS)), pa.array(ranks.view(np.int64)),
                     batch.column("node")], names=["bucket", "rank", "node"])

    return nodes.select("node").mapInArrow(turn, "bucket long, rank long, node long")


def stretches(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into stretches of ``length`` at most, between two buckets if possible."""
    rest = None
    for batch in batches:
        rest = pa.concat_batches([rest, batch]) if rest else batch
        while rest.num_rows > length:
            buckets = rest.column("bucket").to_numpy()
            stop = int(np.searchsorted(buckets[:length + 1], buckets[length])) or length
            yield rest.slice(0, stop)
            rest = rest.slice(stop)
    if rest and rest.num_rows:
        yield rest


def new_links(codes: np.ndarray, buckets: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Pairs of parts that the links between codes of one bucket connect, without circles.

    ``codes`` should lie in Gray order. ``parts`` says which codes are connected already.
    """
    # From the codes up: the bits shared within each group, their values, and the least and
    # greatest bucket and part. Bits of upper levels are also shared below, so comparing two
    # groups counts the differences of all levels above as well.
    shared = np.full(len(codes), ~np.uint64(0))
    levels = [(shared, codes, buckets, buckets, parts, parts)]
    while len(levels[-1][0]) > 1:
        shared, values, *limits = levels[-1]
        starts = np.arange(0, len(values), FAN)
        own = np.repeat(values[starts], FAN)[:len(values)]
        shared = np.bitwise_and.reduceat(shared, starts) & ~np.bitwise_or.reduceat(
            values ^ own, starts)
        levels.append((shared, values[starts] & shared, *(
            pick.reduceat(limit, starts) for pick, limit in
            zip((np.minimum, np.maximum) * 2, limits))))
    names, label = np.unique(parts, return_inverse=True)
    root = np.arange(len(names))
    links = []
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > STEP:
            todo += [(level, a[STEP:], b[STEP:]), (level, a[:STEP], b[:STEP])]
            continue
        shared, values, low, high, least, most = levels[level]
        bits = np.bitwise_count((values[a] ^ values[b]) & shared[a] & shared[b])
        near = (bits <= MAX_BITS) & (low[a] <= high[b]) & (low[b] <= high[a]) \
            & ~((least[a] == most[b]) & (most[a] == least[b]) & (least[a] == most[a]))
        a, b = a[near], b[near]
        if level:
            steps = np.arange(FAN)
            a = np.repeat(a[:, None] * FAN + steps, FAN, axis=1).ravel()
            b = np.tile(b[:, None] * FAN + steps, FAN).ravel()
            inside = (a <= b) & (b < len(levels[level - 1][0]))
            todo.append((level - 1, a[inside], b[inside]))
        else:
            links.append(_join(root, label[a], label[b]))
    return names[np.concatenate(links)] if links else np.zeros((0, 2), np.int64)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Connect the parts ``a`` and ``b`` in ``root``; returns the links that it took."""
    taken = [np.zeros((0, 2), np.int64)]
    while True:
        a, b = root[a], root[b]
        open_pairs = a != b
        if not open_pairs.any():
            return np.concatenate(taken)
        a, b = a[open_pairs], b[open_pairs]
        high, which = np.unique(np.maximum(a, b), return_index=True)
        root[high] = np.minimum(a, b)[which]
        taken.append(np.stack([high, root[high]], axis=1))
        while (root[root] != root).any():
            root[:] = root[root]


def _codes(ranks: pa.Array) -> np.ndarray:
    ranks = ranks.to_numpy(zero_copy_only=False).view(np.uint64)
    return ranks ^ (ranks >> np.uint64(1))


def _link_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Links within each stretch, and the buckets at its two ends."""
    for rows in stretches(batches, length):
        buckets = rows.column("bucket").to_numpy()
        links = new_links(_codes(rows.column("rank")), buckets, rows.column("node").to_numpy())
        ends = np.unique(buckets[[0, -1]])
        none = pa.nulls(len(ends), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.array(links[:, side]), none]) for side in (0, 1)]
            + [pa.concat_arrays([pa.nulls(len(links), pa.int64()), pa.array(ends)])],
            names=["a", "b", "bucket"])


def _pack_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per stretch and bucket, with the bits that its nodes share."""
    for rows in stretches(batches, length):
        buckets = rows.column("bucket").to_numpy()
        edges = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets))
        codes, parts = _codes(rows.column("rank")), rows.column("part").to_numpy()
        starts = edges[:-1]
        same = ~np.bitwise_or.reduceat(codes ^ np.repeat(codes[starts], np.diff(edges)), starts)
        lists = [pa.ListArray.from_arrays(edges.astype(np.int32), values)
                 for values in (codes.view(np.int64), parts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(buckets[starts]), pa.array(same.view(np.int64)),
             pa.array(codes[starts].view(np.int64)), pa.array(np.minimum.reduceat(parts, starts)),
             pa.array(np.maximum.reduceat(parts, starts)), *lists],
            names=["bucket", "shared", "value", "least", "most", "codes", "parts"])


PACKED = ("bucket long, shared long, value long, least long, most long, "
          "codes array<long>, parts array<long>")


def _link_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the two stretches of each row."""
    for batch in batches:
        for i in range(batch.num_rows):
            codes, parts = (np.concatenate([batch.column(f"{side}_{name}")[i].values.to_numpy()
                                            for side in "ab"]) for name in ("codes", "parts"))
            links = new_links(codes.view(np.uint64), np.zeros(len(codes), np.int64), parts)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])],
                                             names=["a", "b"])


def links_between(nodes: DataFrame, cut: DataFrame, groups: DataFrame, length: int) -> DataFrame:
    """Links between nodes of different groups in the buckets that several stretches share."""
    # There are TURNS * 2**LEAD_BITS buckets at most, so these fit every task.
    rows = (turned(nodes).join(F.broadcast(cut), "bucket").join(groups, "node", "left")
            .select("bucket", "rank", F.coalesce("component", "node").alias("part")))
    packed = stored(
        rows.repartitionByRange("bucket", "part", "rank")
        .sortWithinPartitions("bucket", "part", "rank")
        .mapInArrow(lambda batches: _pack_stretches(batches, length), PACKED)
        .withColumn("number", F.monotonically_increasing_id()), "stretches")
    a, b = ([F.col(c).alias(c if c == "bucket" else f"{side}_{c}") for c in packed.columns]
            for side in "ab")
    differ = F.bit_count(F.col("a_value").bitwiseXOR(F.col("b_value"))
                         .bitwiseAND(F.col("a_shared")).bitwiseAND(F.col("b_shared")))
    return (packed.select(*a).join(packed.select(*b), "bucket")
            .where("a_number <= b_number").where(differ <= MAX_BITS)
            .where("least(a_least, b_least) < greatest(a_most, b_most)")
            .select("a_codes", "a_parts", "b_codes", "b_parts")
            .mapInArrow(_link_pairs, "a long, b long"))


def connected_nodes(nodes: DataFrame, length: int = STRETCH) -> DataFrame:
    """Component of every node that has a link and isn't the smallest of its component."""
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(turned(nodes).repartitionByRange(partitions, "bucket", "rank")
                   .sortWithinPartitions("bucket", "rank")
                   .mapInArrow(lambda batches: _link_stretches(batches, length),
                               "a long, b long, bucket long"), "links")
    groups = connected_components(found.where("a is not null").select("a", "b"))
    cut = stored(found.where("bucket is not null").groupBy("bucket").count().where("count > 1")
                 .select("bucket"), "cut_buckets")
    if cut.isEmpty():
        return groups
    more = stored(links_between(nodes, cut, groups, length), "links_between")
    if more.isEmpty():
        return groups
    return connected_components(groups.toDF("a", "b").unionByName(more))


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) by the bits of their fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest doc_id that can be reached over fingerprints at most MAX_BITS apart.
    """
    signed = stored(fingerprints(docs), "fingerprints")
    nodes = stored(signed.where("doc_id is not null").groupBy("node")
                   .agg(F.min("doc_id").alias("first")), "nodes")
    placed = nodes.join(connected_nodes(nodes), "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    heads = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(heads, "component").select("node", "component_id")
    return signed.join(named, "node", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
