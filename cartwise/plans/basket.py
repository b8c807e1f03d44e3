"""Basket association jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwise.operators import basket as ops
from cartwise.session import work_path
from cartwise.sources import tables
from cartwise.sources.results import new_result_path
from cartwise.sources.sinks import read_csv_result, write_csv_result

# Name and columns of the basket job's stored result.
RESULT = "commodity_correlations"
ASSOCIATION_SCHEMA = T.StructType([
    T.StructField("target_commodity", T.StringType()),
    T.StructField("predictor", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.purchase_lines(spark, root), tables.products(spark, root)


def basket_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (basket_num, trimmed commodity) presence pairs."""
    return ops.basket_matrix(*_inputs(spark, root))


def commodity_support(spark: SparkSession, root: str) -> DataFrame:
    """Baskets holding each commodity."""
    return ops.commodity_support(*_inputs(spark, root))


def top_commodities(spark: SparkSession, root: str) -> DataFrame:
    """The three commodities in the most baskets: the model's targets."""
    return ops.top_commodities(*_inputs(spark, root))


def basket_regression(spark: SparkSession, root: str) -> DataFrame:
    """Every coefficient of the three least-squares fits."""
    coefficients = ops.regression_coefficients(*_inputs(spark, root))
    return coefficients.select("target_commodity", "predictor", "coefficient")


def _top_predictors(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_predictors(ops.regression_coefficients(*_inputs(spark, root)))


def top_predictors(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest signed coefficients per target."""
    return _top_predictors(spark, root)


def commodity_associations(spark: SparkSession, root: str) -> DataFrame:
    """The basket job's result table."""
    return ops.commodity_associations(_top_predictors(spark, root))


def unordered_pair_key(spark: SparkSession, root: str) -> DataFrame:
    """Association rows with an order-free pair key."""
    keyed = ops.with_pair_key(commodity_associations(spark, root))
    return keyed.select("target_commodity", "predictor", "pair_lo", "pair_hi")


def dedupe_association_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One row per unordered commodity pair."""
    return ops.dedupe_association_pairs(_top_predictors(spark, root))


def top_associations(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard chart: ten strongest deduplicated pairs."""
    return ops.top_associations(ops.dedupe_association_pairs(_top_predictors(spark, root)))


def association_chart(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's association bars with their labels and rounded coefficients."""
    return ops.association_chart(ops.top_associations(
        ops.dedupe_association_pairs(_top_predictors(spark, root))))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Baskets per week by number of lines: a health check of the basket model's input."""
    return ops.basket_size_distribution(tables.purchase_lines(spark, root))


def basket_commodity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Baskets per week by number of distinct commodities, the basket model's input width."""
    return ops.basket_commodity_counts(*_inputs(spark, root))


def run_basket_job(spark: SparkSession, root: str, result_path: str) -> DataFrame:
    """Tables to result file: fit, keep the top ten per target, write CSV (overwrite)."""
    associations = ops.commodity_associations(
        ops.top_predictors(ops.regression_coefficients(*_inputs(spark, root)))
    )
    write_csv_result(associations, result_path)
    return read_csv_result(spark, result_path, ASSOCIATION_SCHEMA)


def basket_association_job(spark: SparkSession, root: str) -> DataFrame:
    """The basket job storing its result for the reports."""
    return run_basket_job(spark, root, new_result_path(spark, root, RESULT))


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the associations as a headed CSV file set and read them back."""
    out = work_path(spark, "csv_export")
    write_csv_result(commodity_associations(spark, root), out)
    return read_csv_result(spark, out, ASSOCIATION_SCHEMA)


_BASKET_LINES = """
SELECT DISTINCT t.basket_num,
       regexp_replace(p.commodity, '^[ \\t\\r\\n\\x0B\\f]+|[ \\t\\r\\n\\x0B\\f]+$', '', 'g') AS commodity
FROM purchase_lines AS t
JOIN products AS p ON t.product_num = p.product_num
WHERE t.basket_num IS NOT NULL
"""

BASKET_MATRIX_SQL = """
SELECT basket_num, commodity FROM (""" + _BASKET_LINES + """) AS m
WHERE commodity IS NOT NULL AND commodity <> ''
"""

COMMODITY_SUPPORT_SQL = """
SELECT commodity, COUNT(*) AS baskets FROM (""" + BASKET_MATRIX_SQL + """) AS m
GROUP BY commodity
"""

TOP_COMMODITIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY baskets DESC, commodity ASC) AS INTEGER) AS target_rank,
       commodity, baskets
FROM (""" + COMMODITY_SUPPORT_SQL + """) AS s
QUALIFY target_rank <= 3
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT year, week_num, basket_lines, COUNT(*) AS baskets
FROM (
    SELECT year, week_num, basket_num, COUNT(*) AS basket_lines
    FROM purchase_lines
    WHERE basket_num IS NOT NULL
    GROUP BY year, week_num, basket_num
) AS b
GROUP BY year, week_num, basket_lines
"""

BASKET_COMMODITY_COUNTS_SQL = """
WITH found AS (
    SELECT l.basket_num, l.year, l.week_num,
           trim(p.commodity, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS label
    FROM purchase_lines AS l JOIN products AS p ON p.product_num = l.product_num
    WHERE l.basket_num IS NOT NULL
), baskets AS (
    SELECT basket_num, COUNT(DISTINCT label) AS commodities, MIN((year, week_num)) AS week
    FROM found WHERE label <> '' GROUP BY basket_num
)
SELECT week[1] AS year, week[2] AS week_num, commodities, COUNT(*) AS baskets
FROM baskets GROUP BY 1, 2, 3
"""
