"""Churn jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.operators import churn as ops
from cartwise.session import work_path
from cartwise.sources import tables
from cartwise.sources.results import new_result_path
from cartwise.sources.sinks import write_csv_result

# Name and columns of the churn job's stored result.
RESULT = "at_risk_customers"
RESULT_SCHEMA = (
    T.StructType()
    .add("hshd_num", T.LongType()).add("total_spend", T.DecimalType(22, 2))
    .add("total_visits", T.LongType()).add("days_since_last_purchase", T.IntegerType())
    .add("loyalty_flag", T.IntegerType()).add("churned", T.IntegerType())
    .add("churn_prob", T.DoubleType()).add("churn_risk", T.IntegerType())
)


def _features(spark: SparkSession, root: str) -> DataFrame:
    return ops.churn_features(tables.purchase_lines(spark, root), tables.households(spark, root))


def household_features(spark: SparkSession, root: str) -> DataFrame:
    """Spend, dated lines and last purchase per household."""
    return ops.household_features(tables.purchase_lines(spark, root))


def household_recency(spark: SparkSession, root: str) -> DataFrame:
    """Days from each household's last purchase to the data set's latest date."""
    return ops.household_recency(tables.purchase_lines(spark, root))


def loyalty_flag(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty model feature per stored household."""
    return ops.loyalty_flag(tables.households(spark, root))


def loyalty_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty flag for every purchasing household, null when not stored."""
    lines = tables.purchase_lines(spark, root)
    return ops.loyalty_left_join(ops.household_features(lines), tables.households(spark, root))


def churn_label(spark: SparkSession, root: str) -> DataFrame:
    """Churned = recency above 90 days."""
    return ops.churn_labels(tables.purchase_lines(spark, root))


def churn_features(spark: SparkSession, root: str) -> DataFrame:
    """The model's input table."""
    return _features(spark, root)


def transaction_cap(spark: SparkSession, root: str) -> DataFrame:
    """The first 20,000 lines in a fixed total order."""
    return ops.transaction_cap(tables.purchase_lines(spark, root))


def churn_split(spark: SparkSession, root: str) -> DataFrame:
    """Hashed 80/20 split of purchasing households."""
    lines = tables.purchase_lines(spark, root)
    return ops.churn_split(lines.where("hshd_num is not null").select("hshd_num").distinct())


def churn_train(spark: SparkSession, root: str) -> DataFrame:
    """Fit the forest on the training split; report each feature's importance."""
    model, _ = ops.fit_on_training_split(_features(spark, root))
    return spark.createDataFrame(ops.feature_importances(model),
                                 "feature string, importance double")


def churn_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Predicted classes for the held-out households."""
    return ops.churn_holdout(_features(spark, root))


def churn_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability and risk flag for every household with a known recency."""
    return ops.churn_scores(_features(spark, root))


def train_and_save(spark: SparkSession, root: str, model_path: str) -> ops.ChurnModel:
    """Fit the forest on the training split and store it for later scoring jobs."""
    model, _ = ops.fit_on_training_split(_features(spark, root))
    model.save(spark, model_path)
    return model


def run_churn_job(spark: SparkSession, root: str, result_path: str,
                  model: ops.ChurnModel | None = None) -> DataFrame:
    """Tables to result file: features, split, train (unless ``model`` is given),
    score all, rank, write CSV."""
    scores = ops.churn_scores(_features(spark, root), model=model)
    ranked = scores.orderBy(F.col("churn_prob").desc(), F.col("hshd_num").asc())
    write_csv_result(ranked, result_path)
    return ranked


def churn_job(spark: SparkSession, root: str) -> DataFrame:
    """The churn job storing its at-risk list for the reports."""
    return run_churn_job(spark, root, new_result_path(spark, root, RESULT))


def run_forecast_job(spark: SparkSession, root: str, result_path: str) -> DataFrame:
    """Learn from the past snapshot, forecast both, and write the forecast as CSV.

    How well the forecast did on the past test households goes to ``<result_path>-report``.
    """
    forecast = ops.forecast_churn(tables.purchase_lines(spark, root),
                                  tables.households(spark, root))
    write_csv_result(forecast, result_path)
    write_csv_result(ops.forecast_report(forecast), f"{result_path}-report")
    return forecast


def churn_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast which households will stop buying in the next 91 days."""
    return run_forecast_job(spark, root, work_path(spark, "churn_forecast"))


HOUSEHOLD_FEATURES_SQL = """
SELECT hshd_num,
       CAST(COALESCE(SUM(spend), 0) AS DECIMAL(22,2)) AS total_spend,
       COUNT(purchase) AS total_visits,
       MAX(purchase) AS last_purchase
FROM purchase_lines
WHERE hshd_num IS NOT NULL
GROUP BY hshd_num
"""

HOUSEHOLD_RECENCY_SQL = """
SELECT hshd_num,
       CAST(date_diff('day', MAX(purchase), (SELECT MAX(purchase) FROM purchase_lines)) AS INTEGER)
           AS days_since_last_purchase
FROM purchase_lines
WHERE hshd_num IS NOT NULL
GROUP BY hshd_num
"""

LOYALTY_FLAG_SQL = """
SELECT hshd_num, CAST(CASE WHEN l = 1 THEN 1 ELSE 0 END AS INTEGER) AS loyalty_flag
FROM households
"""

LOYALTY_LEFT_JOIN_SQL = """
SELECT f.hshd_num, CAST(CASE WHEN h.hshd_num IS NULL THEN NULL
                             WHEN h.l = 1 THEN 1 ELSE 0 END AS INTEGER) AS loyalty_flag
FROM (SELECT DISTINCT hshd_num FROM purchase_lines WHERE hshd_num IS NOT NULL) AS f
LEFT JOIN households AS h ON f.hshd_num = h.hshd_num
"""

CHURN_LABEL_SQL = """
SELECT hshd_num, days_since_last_purchase,
       CAST(CASE WHEN days_since_last_purchase > 90 THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM (""" + HOUSEHOLD_RECENCY_SQL + """) AS r
"""

CHURN_FEATURES_SQL = """
SELECT f.hshd_num, f.total_spend, f.total_visits, r.days_since_last_purchase,
       l.loyalty_flag,
       CAST(CASE WHEN r.days_since_last_purchase > 90 THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM (""" + HOUSEHOLD_FEATURES_SQL + """) AS f
JOIN (""" + HOUSEHOLD_RECENCY_SQL + """) AS r ON r.hshd_num = f.hshd_num
JOIN (""" + LOYALTY_LEFT_JOIN_SQL + """) AS l ON l.hshd_num = f.hshd_num
"""

TRANSACTION_CAP_SQL = """
SELECT basket_num, hshd_num, purchase, product_num, spend, units, store_r, week_num, year
FROM purchase_lines
ORDER BY basket_num NULLS FIRST, hshd_num NULLS FIRST, purchase NULLS FIRST,
         product_num NULLS FIRST, spend NULLS FIRST, units NULLS FIRST, store_r NULLS FIRST,
         week_num NULLS FIRST, year NULLS FIRST
LIMIT 20000
"""

CHURN_SPLIT_SQL = """
SELECT hshd_num,
       (('0x' || substr(md5('42:' || CAST(hshd_num AS VARCHAR)), 1, 8))::BIGINT % 100) < 20
           AS is_test
FROM purchase_lines
WHERE hshd_num IS NOT NULL
GROUP BY hshd_num
"""
