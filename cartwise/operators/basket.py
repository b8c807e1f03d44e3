"""Basket associations: which commodities predict the presence of the most
frequently bought ones.

A basket is its ``basket_num``; a commodity is present in a basket when any of
its lines names a product of that (trimmed) commodity. For each of the top
three commodities the job fits ordinary least squares, with intercept, of the
target's 0/1 presence on the presence of every other commodity.

The dense basket x commodity matrix is never built. With 0/1 columns the
normal equations need only basket counts: N baskets, n_i baskets holding i,
n_ij baskets holding both. Spark computes those in one pass: lines are
grouped into per-basket commodity sets (partial aggregation keeps a hot
basket to one bounded set per map task), each task adds up its sets' co-
occurrence counts with NumPy, and a tiny shuffle sums the task results. Only
K x K counts, K the number of commodities, reach the driver, where the
centred system is solved for the minimum-norm coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.functions.labels import association_label, fixed_places
from cartwise.functions.text import trim_label, unordered_pair

TARGETS = 3
PREDICTORS = 10
# A task counts pairs of commodities in square blocks with so many labels a side, and holds
# so many blocks at once. Only the driver, which solves the equations, has all counts.
BLOCK_LABELS = 1024
HELD_BLOCKS = 16
# Rounding used for ranking coefficients, so that float noise cannot reorder ties.
RANK_DECIMALS = 6

GRAM_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("n", T.LongType()),
])
COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("target_rank", T.IntegerType()),
    T.StructField("target_commodity", T.StringType()),
    T.StructField("predictor", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])


def product_commodities(products: DataFrame) -> DataFrame:
    """product_num -> trimmed commodity, for products whose label is not blank."""
    trimmed = products.select("product_num", trim_label("commodity").alias("commodity"))
    return trimmed.where(F.col("commodity").isNotNull() & (F.col("commodity") != ""))


def basket_lines(lines: DataFrame, products: DataFrame, *keep: str) -> DataFrame:
    """(basket_num, commodity) for every line with a basket and a known, labelled product."""
    facts = lines.select("basket_num", "product_num", *keep) \
        .where(F.col("basket_num").isNotNull())
    return facts.join(product_commodities(products), "product_num") \
        .select("basket_num", "commodity", *keep)


def basket_matrix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Presence pairs: one row per distinct (basket_num, commodity)."""
    return basket_lines(lines, products).distinct()


def commodity_support(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Number of distinct baskets holding each commodity."""
    return basket_matrix(lines, products).groupBy("commodity").agg(
        F.count(F.lit(1)).alias("baskets")
    )


def _rank_support(support: DataFrame, k: int) -> DataFrame:
    order = [F.col("baskets").desc(), F.col("commodity").asc()]
    top = support.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("target_rank"),
        "commodity",
        "baskets",
    )


def top_commodities(lines: DataFrame, products: DataFrame, k: int = TARGETS) -> DataFrame:
    """The k commodities found in the most baskets, ties by label (code point)."""
    return _rank_support(commodity_support(lines, products), k)


def _presence(rows: np.ndarray, labels: np.ndarray, count: int, block: int, size: int
              ) -> np.ndarray:
    """Which of ``count`` baskets hold which labels of a block; baskets are rows."""
    own = labels // size == block
    presence = np.zeros((count, size), dtype=np.float32)
    presence[rows[own], labels[own] % size] = 1.0
    return presence


def _partial_counts(size: int, held: int, chunk_rows: int = 4096):
    """Per task: in how many of its baskets two labels meet, for labels i <= j.

    Counts are summed in blocks of ``size`` x ``size`` labels. When more than ``held`` blocks
    are in use, their counts are handed on, so memory doesn't grow with the labels. Row
    (-1, -1) carries the number of baskets.
    """
    def rows_of(blocks: dict[tuple[int, int], np.ndarray], baskets: int) -> pd.DataFrame:
        parts = [(np.array([-1]), np.array([-1]), np.array([baskets]))]
        for (a, b), counts in blocks.items():
            i, j = np.nonzero(np.triu(counts) if a == b else counts)
            parts.append((i + a * size, j + b * size, counts[i, j]))
        i, j, n = map(np.concatenate, zip(*parts))
        return pd.DataFrame({"i": i.astype(np.int32), "j": j.astype(np.int32),
                             "n": n.astype(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: dict[tuple[int, int], np.ndarray] = {}
        baskets = 0
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                part = batch["items"].iloc[start:start + chunk_rows]
                baskets += len(part)
                labels = np.concatenate(part.to_numpy()).astype(np.int64)
                rows = np.repeat(np.arange(len(part)), part.map(len).to_numpy())
                used = np.unique(labels // size)
                for a in used:
                    one = _presence(rows, labels, len(part), a, size)
                    for b in used[used >= a]:
                        other = one if a == b else _presence(rows, labels, len(part), b, size)
                        # Counts stay below 2**24 per chunk, so float32 products are exact.
                        counts = (one.T @ other).astype(np.int64)
                        blocks[a, b] = blocks[a, b] + counts if (a, b) in blocks else counts
                        if len(blocks) > held:
                            yield rows_of(blocks, 0)
                            blocks = {}
        yield rows_of(blocks, baskets)
    return run


def commodity_vocabulary(products: DataFrame) -> list[str]:
    """Sorted distinct trimmed labels; small (bounded by the product dimension's labels)."""
    labels = product_commodities(products).select("commodity").distinct()
    return [r.commodity for r in labels.orderBy("commodity").collect()]


def cooccurrence_counts(lines: DataFrame, products: DataFrame, vocabulary: list[str]
                        ) -> tuple[int, np.ndarray]:
    """(N baskets, K x K basket co-occurrence counts) in one distributed pass."""
    spark = lines.sparkSession
    k = len(vocabulary)
    index = spark.createDataFrame(
        [(label, pos) for pos, label in enumerate(vocabulary)], "commodity string, idx int"
    )
    product_index = product_commodities(products).join(F.broadcast(index), "commodity").select(
        "product_num", "idx"
    )
    facts = lines.select("basket_num", "product_num").where(F.col("basket_num").isNotNull())
    sets = (
        facts.join(product_index, "product_num")
        .groupBy("basket_num")
        .agg(F.collect_set("idx").alias("items"))
        .select("items")
    )
    partials = sets.mapInPandas(_partial_counts(BLOCK_LABELS, HELD_BLOCKS), GRAM_SCHEMA)
    totals = partials.groupBy("i", "j").agg(F.sum("n").alias("n")).toArrow()
    i, j, n = (totals[c].to_numpy() for c in ("i", "j", "n"))
    pair = i >= 0
    gram = np.zeros((k, k), dtype=np.float64)
    gram[i[pair], j[pair]] = gram[j[pair], i[pair]] = n[pair]
    return int(n[~pair].sum()), gram


def solve_coefficients(baskets: int, gram: np.ndarray, vocabulary: list[str],
                       targets: list[str]) -> list[tuple[int, str, str, float]]:
    """Minimum-norm least-squares coefficients of each target on all other commodities.

    Centring removes the intercept: C = N * G - n n^T (a scaled covariance),
    beta = pinv(C[o, o]) C[o, t]. Commodities absent from every basket are
    not predictors.
    """
    support = np.diag(gram).copy()
    present = [i for i in range(len(vocabulary)) if support[i] > 0]
    position = {vocabulary[i]: p for p, i in enumerate(present)}
    g = gram[np.ix_(present, present)]
    n = support[present]
    centred = baskets * g - np.outer(n, n)
    out = []
    for rank, target in enumerate(targets, start=1):
        t = position[target]
        others = [p for p in range(len(present)) if p != t]
        if not others:
            continue
        a = centred[np.ix_(others, others)]
        b = centred[others, t]
        beta = np.linalg.lstsq(a, b, rcond=None)[0]
        for p, coef in zip(others, beta):
            out.append((rank, target, vocabulary[present[p]], float(coef)))
    return out


def regression_coefficients(lines: DataFrame, products: DataFrame, k: int = TARGETS) -> DataFrame:
    """target_rank, target_commodity, predictor, coefficient for the top-k targets."""
    spark: SparkSession = lines.sparkSession
    vocabulary = commodity_vocabulary(products)
    baskets, gram = cooccurrence_counts(lines, products, vocabulary)
    support = dict(zip(vocabulary, np.diag(gram)))
    ranked = sorted(
        (label for label, s in support.items() if s > 0),
        key=lambda label: (-support[label], label),
    )
    rows = solve_coefficients(baskets, gram, vocabulary, ranked[:k])
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def top_predictors(coefficients: DataFrame, k: int = PREDICTORS) -> DataFrame:
    """Per target, the k largest signed coefficients (rounded for ranking), ties by predictor."""
    window = Window.partitionBy("target_commodity").orderBy(
        F.round("coefficient", RANK_DECIMALS).desc(), F.col("predictor").asc()
    )
    ranked = coefficients.withColumn("pred_rank", F.row_number().over(window).cast("int"))
    return ranked.where(F.col("pred_rank") <= k).select(
        "target_rank", "target_commodity", "pred_rank", "predictor", "coefficient"
    )


def commodity_associations(predictors: DataFrame) -> DataFrame:
    """The basket job's result rows: target, predictor, coefficient."""
    return predictors.select("target_commodity", "predictor", "coefficient")


def with_pair_key(associations: DataFrame) -> DataFrame:
    """Adds pair_lo / pair_hi, the same for A->B and B->A."""
    lo, hi = unordered_pair("target_commodity", "predictor")
    return associations.withColumn("pair_lo", lo).withColumn("pair_hi", hi)


def dedupe_association_pairs(predictors: DataFrame) -> DataFrame:
    """One row per unordered pair: larger absolute coefficient, ties to the lower target rank."""
    keyed = with_pair_key(predictors)
    window = Window.partitionBy("pair_lo", "pair_hi").orderBy(
        F.round(F.abs("coefficient"), RANK_DECIMALS).desc(), F.col("target_rank").asc()
    )
    return (
        keyed.withColumn("_pick", F.row_number().over(window))
        .where(F.col("_pick") == 1)
        .select("target_commodity", "predictor", "coefficient")
    )


def top_associations(deduped: DataFrame, k: int = PREDICTORS) -> DataFrame:
    """The k deduplicated pairs with the largest signed coefficients."""
    order = [F.round("coefficient", RANK_DECIMALS).desc(), F.col("target_commodity").asc(),
             F.col("predictor").asc()]
    top = deduped.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "target_commodity", "predictor", "coefficient",
    )


def basket_commodity_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Baskets per week by their number of distinct commodities.

    A basket counts once, in the earliest week that its lines carry.
    """
    week = F.struct("year", "week_num")
    return (
        basket_lines(lines, products, "year", "week_num")
        .groupBy("basket_num", "commodity").agg(F.min(week).alias("week"))
        .groupBy("basket_num").agg(F.count(F.lit(1)).alias("commodities"),
                                   F.min("week").alias("week"))
        .groupBy("week.year", "week.week_num", "commodities")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Baskets per week by their number of lines (repeats counted).

    A basket belongs to the week its lines carry; lines without a basket are
    left out. Both aggregations combine map-side, so a very large basket is
    one partial count per task.
    """
    per_basket = (
        lines.where(F.col("basket_num").isNotNull())
        .groupBy("year", "week_num", "basket_num")
        .agg(F.count(F.lit(1)).alias("basket_lines"))
    )
    return per_basket.groupBy("year", "week_num", "basket_lines").agg(
        F.count(F.lit(1)).alias("baskets")
    )


def association_chart(top: DataFrame) -> DataFrame:
    """The association chart's bars: rank, 'predictor → target' label, the
    coefficient and its three-decimal text."""
    return top.select(
        "rank", association_label("predictor", "target_commodity").alias("label"),
        "coefficient", fixed_places("coefficient", 3).alias("coefficient_text"),
    )
