"""Near duplicates: documents whose sets of five-word shingles are 75% alike or more.

1. Every text gets a MinHash signature (``cartwise.llm.minhash``). Texts with equal sets
   become one class, so that copies cost nothing later.
2. Signature bands are bucket keys. Within a bucket only one document, the one that meets
   the most others over all its buckets, is paired with the rest: a star, whose size is
   linear in the bucket's. In a family of edited copies that centre is the original, which
   is more like each copy than the copies are like each other.
3. Every pair is confirmed on the full sets of both texts. Connected components of the
   confirmed links are the first groups.
4. Members of one bucket that are in different groups by then may still be linked, if both
   are unlike the centre. So in such buckets everyone's sketch is compared with the sketches
   of the other groups, block by block. The full sets of those that look alike meet in the
   same way, and only links that connect groups leave them, fewer than there are members.
5. Connected components of all links are the groups of near duplicates.

A link at the threshold of 75% shares no band with probability 0.0004; closer ones less. Its
sketches are that unlike with probability 0.00001.

Defined results: a text without words has an empty set and links with nothing; rows with
a null ``doc_id`` take no part and are kept; rows that share a ``doc_id`` count as one
document; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.minhash import band_keys, set_keys, shingle_sets, signatures, sketches
from cartwise.llm.storage import stored
from cartwise.llm.words import text_bytes, text_slices

# A pair is linked if 100 * shared >= PERCENT * united shingles.
PERCENT = 75
# Sketches that agree in less than this much under PERCENT are left out: 4.3 standard deviations.
SKETCH_MARGIN = 12
# Members of a bucket are compared block by block; a block has so many rows and bytes.
BLOCK_ROWS, BLOCK_BYTES = 1024, 1 << 18
# Pairs of blocks that a task holds at a time, and shingles that it counts at a time.
PAIRS_AT_A_TIME = 128
COLUMNS = 4096
# Bits that tell which documents a step needs; they go to every task.
BITS = 1 << 26


def signed_sets(docs: DataFrame) -> DataFrame:
    """Set size, set key, band keys and sketch of every document; no keys for an empty set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                values, bounds = shingle_sets(rows.column("text"))
                sizes = np.diff(bounds)
                held = np.flatnonzero(sizes)
                signature = signatures(values, np.append(bounds[held], len(values)))
                bands = band_keys(signature)
                sketch = np.where(sizes > 0, signature.shape[1], 0)
                counts = np.where(sizes > 0, bands.shape[1], 0)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(sizes),
                    pa.array(set_keys(values, bounds).view(np.int64)),
                    pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32),
                                             bands.ravel().view(np.int64)),
                    pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer(
                        np.append(0, np.cumsum(sketch)).astype(np.int32)),
                        pa.py_buffer(sketches(signature))]),
                ], names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_key long, bands array<long>, "
                                 "sketch binary")


def bucket_members(classes: DataFrame) -> DataFrame:
    """Members of all buckets of ``classes`` (doc_id, bands) with more than one."""
    members = classes.select(F.explode("bands").alias("bucket"), "doc_id")
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(shared, "bucket")


def star_pairs(members: DataFrame) -> DataFrame:
    """Candidate pairs (centre, member): a star per bucket."""
    reach = members.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    centres = (members.join(reach, "doc_id").groupBy("bucket")
               .agg(F.max(F.struct("reach", (-F.col("doc_id")).alias("minus_id"))).alias("best"))
               .select("bucket", (-F.col("best.minus_id")).alias("centre")))
    return (members.join(centres, "bucket").where("centre != doc_id")
            .select("centre", F.col("doc_id").alias("member")).distinct())


def among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without nearly all documents whose doc_id is not in the one column of ``ids``.

    Every id sets one of ``BITS`` bits, so what is left out needs no shuffle. Few others have
    the bit of a wanted one; the join that follows drops them.
    """
    def bit(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(BITS))

    wanted = bit(ids.columns[0])
    maps = ids.groupBy(F.bitmap_bucket_number(wanted).alias("_map")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(wanted)).alias("_bits"))
    place = F.bitmap_bit_position(bit("doc_id"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))),
                  16, 10).cast("long")
    return docs.join(F.broadcast(maps), F.bitmap_bucket_number(bit("doc_id")) == F.col("_map")) \
        .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*docs.columns)


def open_links(members: DataFrame, classes: DataFrame, groups: DataFrame, docs: DataFrame,
               percent: int) -> DataFrame:
    """Pairs of groups (centre, member) with a bucket in common and a link between them."""
    grouped = (members.select("bucket", "doc_id")
               .join(groups, F.col("doc_id") == F.col("node"), "left")
               .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("group")))
    several = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")) \
        .where("low < high").select("bucket")
    sketched = classes.select("doc_id", "n_shingles", F.col("sketch").alias("data"))
    alike = stored(
        block_pairs(grouped.join(several, "bucket").join(sketched, "doc_id"))
        .mapInArrow(lambda batches: _look_alike(batches, percent),
                    "bucket long, group long, doc_id long").distinct(),
        "open_members", PAIRS_AT_A_TIME)
    wanted = alike.select("doc_id").distinct()
    sets = (among(docs, wanted).join(wanted, "doc_id", "left_semi").select("doc_id", "text")
            .mapInArrow(_sets, "doc_id long, n_shingles long, data binary"))
    return stored(
        block_pairs(alike.join(sets, "doc_id"))
        .mapInArrow(lambda batches: _linked_groups(batches, percent), "centre long, member long")
        .distinct(), "open_links", PAIRS_AT_A_TIME)


def block_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of blocks of a bucket's members, each pair once, that hold several groups.

    ``rows`` has a bucket, group, doc_id, n_shingles and the data to compare.
    """
    blocks = stored(rows.select("bucket", "group", "doc_id", "n_shingles", "data")
                    .repartitionByRange("bucket", "group", "doc_id")
                    .sortWithinPartitions("bucket", "group", "doc_id")
                    .mapInArrow(_blocks, BLOCKS)
                    .withColumn("number", F.monotonically_increasing_id()), "bucket_blocks")
    a, b = ([F.col(c).alias(c if c == "bucket" else f"{side}_{c}") for c in blocks.columns]
            for side in "ab")
    return (blocks.select(*a).join(blocks.select(*b), "bucket").where("a_number <= b_number")
            .where("least(a_groups[0], b_groups[0]) < "
                   "greatest(element_at(a_groups, -1), element_at(b_groups, -1))")
            .drop("a_number", "b_number"))


BLOCKS = "bucket long, groups array<long>, doc_ids array<long>, sizes array<long>, data binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the sorted members of each bucket into blocks, one row each."""
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        data, places = text_bytes(batch.column("data"))
        first = np.searchsorted(buckets, buckets)
        part = np.maximum((places[:-1] - places[first]) // BLOCK_BYTES,
                          (np.arange(len(buckets)) - first) // BLOCK_ROWS)
        new = (np.diff(first, prepend=-1) != 0) | (np.diff(part, prepend=0) != 0)
        edges = np.append(np.flatnonzero(new), len(buckets)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(buckets[edges[:-1]]),
             *[pa.ListArray.from_arrays(edges, batch.column(c))
               for c in ("group", "doc_id", "n_shingles")],
             pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
                 None, pa.py_buffer(places[edges].astype(np.int32)),
                 pa.py_buffer(np.ascontiguousarray(data))])],
            names=["bucket", "groups", "doc_ids", "sizes", "data"])


def _two_blocks(batch: pa.RecordBatch, kind: type) -> Iterator[list[list[np.ndarray]]]:
    """Groups, documents, set sizes and data of both blocks of each row."""
    for i in range(batch.num_rows):
        yield [[*(batch.column(f"{side}_{name}")[i].values.to_numpy()
                  for name in ("groups", "doc_ids", "sizes")),
                np.frombuffer(batch.column(f"{side}_data")[i].as_buffer(), kind)]
               for side in "ab"]


def _look_alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Members that by size and sketch may be linked to one of another group."""
    for batch in batches:
        found = [np.zeros((3, 0), np.int64)]
        for bucket, two in zip(batch.column("bucket").to_pylist(), _two_blocks(batch, np.uint8)):
            (groups, docs, sizes, sketch), (others, other_docs, other_sizes, other_sketch) = two
            other_sketch = other_sketch.reshape(len(others), -1)
            seen, other_seen = np.zeros(len(docs), bool), np.zeros(len(others), bool)
            for i, bins in enumerate(sketch.reshape(len(docs), -1)):
                near = np.flatnonzero((others != groups[i]) & (
                    100 * np.minimum(other_sizes, sizes[i])
                    >= percent * np.maximum(other_sizes, sizes[i])))
                alike = (other_sketch[near] == bins).mean(axis=1) * 100 >= percent - SKETCH_MARGIN
                seen[i] = alike.any()
                other_seen[near[alike]] = True
            groups = np.append(groups[seen], others[other_seen])
            docs = np.append(docs[seen], other_docs[other_seen])
            found.append(np.stack([np.full(len(docs), bucket), groups, docs]))
        members = np.unique(np.concatenate(found, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in members],
                                         names=["bucket", "group", "doc_id"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and shingle hashes of every text's set."""
    for batch in batches:
        for rows in text_slices(batch):
            values, bounds = shingle_sets(rows.column("text"))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(np.diff(bounds)),
                pa.Array.from_buffers(pa.binary(), rows.num_rows, [
                    None, pa.py_buffer((8 * bounds).astype(np.int32)), pa.py_buffer(values)]),
            ], names=["doc_id", "n_shingles", "data"])


def _linked_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between groups, as few as connect all groups that are linked in a pair of blocks."""
    for batch in batches:
        found = []
        for (groups, _, sizes, sets), (others, _, other_sizes, other_sets) in \
                _two_blocks(batch, np.uint64):
            shared = shared_counts(sets, sizes, other_sets, other_sizes)
            linked = (groups[:, None] != others) & (
                100 * shared >= percent * (sizes[:, None] + other_sizes - shared))
            one, other = np.nonzero(linked)
            found += spanning_links(np.unique(np.stack([groups[one], others[other]]), axis=1))
        yield pa.RecordBatch.from_pylist(
            [dict(centre=a, member=b) for a, b in set(found)],
            pa.schema([("centre", pa.int64()), ("member", pa.int64())]))


def shared_counts(a: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray
                  ) -> np.ndarray:
    """How many values each set of ``a`` shares with each of ``b``; sets lie one after another."""
    common = np.intersect1d(a, b)
    shared = np.zeros((len(a_sizes), len(b_sizes)), np.int64)
    if len(common) == 0:
        return shared
    held = []
    for values, sizes in ((a, a_sizes), (b, b_sizes)):
        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
        known = np.flatnonzero(common[at] == values)
        known = known[np.argsort(at[known])]
        held.append((at[known], np.repeat(np.arange(len(sizes)), sizes)[known], len(sizes)))
    for start in range(0, len(common), COLUMNS):
        tables = []
        for at, owner, count in held:
            own = slice(*np.searchsorted(at, [start, start + COLUMNS]))
            tables.append(np.zeros((count, COLUMNS), np.float32))
            tables[-1][owner[own], at[own] - start] = 1
        shared += (tables[0] @ tables[1].T).astype(np.int64)
    return shared


def spanning_links(pairs: np.ndarray) -> list[tuple[int, int]]:
    """Those of the pairs that connect nodes which the pairs before them don't."""
    above: dict[int, int] = {}

    def head(node: int) -> int:
        while (up := above.get(node, node)) != node:
            above[node] = above.get(up, up)
            node = up
        return node

    links = []
    for a, b in pairs.T.tolist():
        low, high = sorted((head(a), head(b)))
        if low != high:
            above[high] = low
            links.append((min(a, b), max(a, b)))
    return links


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Those of the pairs whose texts are alike, compared on their full sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in text_slices(batch, "centre_text"):
                for rows in text_slices(half, "member_text"):
                    yield rows.filter(pa.array(_alike(rows, percent))).select(
                        ["centre", "member"])

    # Both joins use the same shuffle of the texts.
    pairs = stored(pairs, "pairs")
    ids = pairs.select("centre").unionByName(pairs.select(F.col("member").alias("centre")))
    texts = among(docs.select("doc_id", "text"), ids)
    return (
        pairs.join(texts.alias("m"), F.col("member") == F.col("m.doc_id"))
        .select("centre", "member", F.col("m.text").alias("member_text"))
        .join(texts.alias("c"), F.col("centre") == F.col("c.doc_id"))
        .select("centre", "member", "member_text", F.col("c.text").alias("centre_text"))
        .mapInArrow(compare, "centre long, member long")
    )


def _alike(rows: pa.RecordBatch, percent: int) -> np.ndarray:
    """Whether the two texts of each row are alike."""
    (a, edges_a), (b, edges_b) = (shingle_sets(rows.column(c))
                                  for c in ("centre_text", "member_text"))
    result = np.zeros(rows.num_rows, bool)
    for i in range(rows.num_rows):
        one, other = a[edges_a[i]:edges_a[i + 1]], b[edges_b[i]:edges_b[i + 1]]
        both = len(np.intersect1d(one, other, assume_unique=True))
        result[i] = 100 * both >= percent * (len(one) + len(other) - both)
    return result


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) by near duplicates.

    Returns ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the smallest doc_id of the
    group) and ``kept`` (the document with that id).
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(signed_sets(docs), "signatures")
    classes = (signed.where("n_shingles > 0 and doc_id is not null")
               .groupBy("set_key", "n_shingles")
               .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"),
                    F.first("sketch").alias("sketch")))
    named = docs.where("doc_id is not null")
    members = stored(bucket_members(classes), "bucket_members")
    groups = connected_components(confirmed(star_pairs(members), named, percent))
    more = open_links(members, classes, groups, named, percent)
    if not more.isEmpty():
        groups = connected_components(groups.toDF("centre", "member").unionByName(more))
    heads = (classes.drop("bands", "sketch")
             .join(groups, F.col("doc_id") == F.col("node"), "left")
             .select("set_key", "n_shingles",
                     F.coalesce("component", "doc_id").alias("component_id")))
    return (
        signed.drop("bands", "sketch").join(heads, ["set_key", "n_shingles"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(),
                                           F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )
