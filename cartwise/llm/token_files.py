"""Token files: every document's subword ids as a Parquet list column.

The files hold one row per document in ascending ``doc_id`` order, next to small
metadata columns. Row groups and pages have a set size, and Parquet's page indexes
let a reader that asks for some documents, or for the metadata alone, skip the
rest of the ids.

Defined results: a null text is an empty one and holds the end id alone; a null
``doc_id`` sorts first; repeated ``doc_id`` values are kept, in order of their texts;
an empty table gives no rows; further columns of the input are not written.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.subwords import encoder, read_tokenizer
from cartwise.llm.words import text_slices

END_ID = 1
ENCODINGS = {
    # Ids of one vocabulary fit a dictionary page, so each takes about two bytes.
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.dictionary.page.size": "1048576"},
    # Differences of neighbouring ids, for vocabularies too large for a dictionary.
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}
FILE_SCHEMA = "doc_id long, n_tokens long, part int, part_start long, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      encoding: str = "dictionary", row_group_bytes: int = 64 << 20,
                      page_bytes: int = 256 << 10) -> None:
    """Encode ``docs`` (doc_id, text) with a tokenizer file and write them to ``path``.

    ``end_id`` is appended to every document. ``part`` numbers the files in document
    order, ``part_start`` counts the ids of earlier documents in the same file.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch):
                ids, counts = encoder(definition.value).encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                edges = np.append(0, np.cumsum(counts + 1))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(counts + 1),
                    pa.array(np.full(len(counts), part, np.int32)), pa.array(start + edges[:-1]),
                    pa.ListArray.from_arrays(edges.astype(np.int32), ids),
                ], names=["doc_id", "n_tokens", "part", "part_start", "tokens"])
                start += int(edges[-1])

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA)
     .write.mode("errorifexists")
     .options(**ENCODINGS[encoding])
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str, first_doc: int | None = None,
                     last_doc: int | None = None) -> DataFrame:
    """Rows of the token files with ``start``, the ids of all documents before each.

    Bounds on ``doc_id`` reach the scan, which skips row groups and pages outside them;
    columns that the caller does not select are not read.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per file, so neither the window nor the broadcast grows with the ids.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    if first_doc is not None:
        rows = rows.where(F.col("doc_id") >= first_doc)
    if last_doc is not None:
        rows = rows.where(F.col("doc_id") <= last_doc)
    return rows.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def checksums(rows: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ids = tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            edges = tokens.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1], edges[1:])]
            yield batch.drop_columns("tokens").append_column(
                "ids_crc32", pa.array(sums, pa.int64()))

    return rows.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
