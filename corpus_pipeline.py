"""From raw documents to training sequences: the stages of the corpus pipeline in order.

Each stage takes all that the one before kept and returns the same columns, except the last,
which returns the pieces of the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import decontamination, near_duplicates, packing, personal_data, repetition
from cartwise.llm.storage import stored
from cartwise.llm.subwords import tokenizer_path


def applied(operator: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """What ``operator`` makes of the documents, with the columns of ``docs``.

    Columns other than ``doc_id`` and ``text`` travel in a struct, so that none of them clashes
    with a column that the operator adds.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(True).alias("row"), *[
        F.col(f"`{c}`").alias(f"own_{c}") for c in others]).alias("others"))
    return operator(packed).select(*[
        F.col("others").getField(f"own_{c}").alias(c) if c in others else c for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are too short or repeat themselves."""
    return applied(lambda rows: repetition.judge_repetition(rows).where("kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return applied(lambda rows: decontamination.add_leaks(rows, benchmark)
                   .where("size(leaks) = 0"), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return applied(lambda rows: personal_data.redact(personal_data.find_personal_data(rows)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts and pack them into sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is written and reread."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
