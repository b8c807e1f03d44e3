"""The jobs of this subpackage on the stored tables, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import (
    decontamination, extraction, language_id, licenses, near_duplicates, packing,
    personal_data, repetition, scoring, simhash, token_files, variants, whitening,
)
from cartwise.llm.subwords import tokenizer_path
from cartwise.session import work_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read back where each lies, with a checksum."""
    path = work_path(spark, "token_files")
    token_files.write_token_files(documents(spark, root), path,
                                  tokenizer_path("word_bpe_49k.json"))
    return token_files.checksums(token_files.read_token_files(spark, path))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids: one row per piece, without its ids."""
    return packing.pack_documents(documents(spark, root), tokenizer_path("byte_bpe_50k.json")) \
        .drop("input_ids")


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by its repeated text; the measures stand beside the verdict."""
    return repetition.judge_repetition(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_covered", "longest_repeat")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by near duplicates; the first of each group is kept."""
    return near_duplicates.near_duplicates(documents(spark, root))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names, and how freely they let it be used."""
    return licenses.scan_licenses(documents(spark, root))


def fold(folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = documents(spark, root).withColumn("held_out", F.coalesce(fold(4) == 2, F.lit(True)))
    return language_id.identify(docs, ~F.col("held_out")) \
        .select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return decontamination.add_leaks(documents(spark, root).select("doc_id", "text"), benchmark) \
        .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, and the spans as text."""
    found = personal_data.find_personal_data(documents(spark, root).select("doc_id", "text"))
    checked = F.filter("spans", lambda s: s.valid & (s.kind != "secret"))

    def count(kind: str) -> Column:
        return F.size(F.filter("checked", lambda s: s.kind == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    return found.withColumn("checked", checked).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(F.col("checked")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learned from four fifths of them."""
    return scoring.score_texts(documents(spark, root), F.coalesce(fold(5) == 1, F.lit(True)),
                               tokenizer_path("word_bpe_49k.json"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are nearly equal."""
    return simhash.simhash_groups(documents(spark, root))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words of all documents, each with the more frequent word that it stands for."""
    return variants.spelling_variants(documents(spark, root))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All usable embeddings on their eight main axes, scaled to unit variance."""
    return whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
