"""Dashboard reports on stored model results; no model is fitted if a result is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import basket as basket_ops
from cartwise.operators import churn as churn_ops
from cartwise.plans import basket, churn
from cartwise.sources import tables
from cartwise.sources.results import newest_result


def at_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Every household of the stored at-risk list, ranked, with the high-risk ones marked."""
    stored = newest_result(spark, root, churn.RESULT, churn.RESULT_SCHEMA)
    if stored is None:
        churn.churn_job(spark, root)
        stored = newest_result(spark, root, churn.RESULT, churn.RESULT_SCHEMA)
    if stored is None:  # no household could be scored
        stored = spark.createDataFrame([], churn.RESULT_SCHEMA)
    return churn_ops.churn_ranking(stored).withColumn(
        "high_risk", F.col("churn_prob") > churn_ops.HIGH_RISK_THRESHOLD)


def association_report(spark: SparkSession, root: str) -> DataFrame:
    """All commodity pairs of the stored association result, strongest first.

    Of A → B and B → A the stronger stays; equal ones go by the targets' support, which is
    counted from the tables.
    """
    stored = newest_result(spark, root, basket.RESULT, basket.ASSOCIATION_SCHEMA)
    if stored is None:
        basket.basket_association_job(spark, root)
        stored = newest_result(spark, root, basket.RESULT, basket.ASSOCIATION_SCHEMA)
    if stored is None:  # no basket holds a known commodity
        stored = spark.createDataFrame([], basket.ASSOCIATION_SCHEMA)
    targets = basket_ops.top_commodities(
        tables.purchase_lines(spark, root), tables.products(spark, root)
    ).select("target_rank", F.col("commodity").alias("target_commodity"))
    pairs = basket_ops.dedupe_association_pairs(
        stored.join(targets, "target_commodity", "left"))
    return basket_ops.top_associations(pairs, basket_ops.TARGETS * basket_ops.PREDICTORS)
