"""Explore page jobs over a folder of stored tables.

The fixed arguments below are the ones the page uses by default or in its
common requests; the operators in ``cartwise.operators.explore`` take any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import explore as ops
from cartwise.session import work_path
from cartwise.sources import tables


def _listing(spark: SparkSession, root: str, argument: str | None = None) -> DataFrame:
    return ops.filtered_listing(
        tables.purchase_lines(spark, root), tables.households(spark, root),
        tables.products(spark, root), argument,
    )


def _dimensions(spark: SparkSession, root: str) -> list[DataFrame]:
    return [tables.households(spark, root), tables.products(spark, root)]


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """The denormalised purchase history: every line with a stored household and product."""
    return _listing(spark, root)


def explore_columns(spark: SparkSession, root: str) -> DataFrame:
    """The 21 explore columns in display order."""
    return _listing(spark, root)


def household_filter(spark: SparkSession, root: str) -> DataFrame:
    """The listing for the typed-in household ' 1 ' (the shared store card)."""
    return _listing(spark, root, " 1 ")


def explore_sort(spark: SparkSession, root: str) -> DataFrame:
    """The whole listing numbered in commodity order."""
    return ops.explore_sort(_listing(spark, root), "COMMODITY", _dimensions(spark, root))


def explore_page(spark: SparkSession, root: str) -> DataFrame:
    """Page 2 of the listing sorted by purchase date."""
    return ops.explore_page(_listing(spark, root), "PURCHASE", page=2)


def explore_page_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows and 1,000-row pages of the unfiltered listing."""
    return ops.page_count(_listing(spark, root, ""))


def explore_request(spark: SparkSession, root: str) -> DataFrame:
    """Household ' 1 ', sorted by basket, page 2, with the listing's totals."""
    return ops.explore_request(_listing(spark, root, " 1 "), "BASKET_NUM", page=2)


def explore_export(spark: SparkSession, root: str) -> DataFrame:
    """The whole listing in default order, written once with page tags, read back."""
    out = ops.explore_export(_listing(spark, root), work_path(spark, "explore_export"),
                             dimensions=_dimensions(spark, root))
    return spark.read.parquet(out)


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines naming households or products missing from their dimension, per key."""
    return ops.orphan_lines(
        tables.purchase_lines(spark, root), tables.households(spark, root),
        tables.products(spark, root),
    )


_STAR_JOIN_FROM = """
FROM purchase_lines AS t
JOIN households AS h ON t.hshd_num = h.hshd_num
JOIN products AS p ON t.product_num = p.product_num
"""

_EXPLORE_SELECT = """
t.hshd_num, t.basket_num, t.purchase, t.product_num, t.spend, t.units, t.store_r,
t.week_num, t.year, h.l, h.age_range, h.marital, h.income_range, h.homeowner,
h.hshd_composition, h.hh_size, h.children, p.department, p.commodity, p.brand_ty,
p.natural_organic_flag
"""

_TIE_BREAK = """
hshd_num ASC NULLS FIRST, basket_num ASC NULLS FIRST, purchase ASC NULLS FIRST,
product_num ASC NULLS FIRST, spend ASC NULLS FIRST, units ASC NULLS FIRST,
store_r ASC NULLS FIRST, week_num ASC NULLS FIRST, year ASC NULLS FIRST
"""

STAR_JOIN_SQL = "SELECT" + _EXPLORE_SELECT + _STAR_JOIN_FROM

EXPLORE_COLUMNS_SQL = STAR_JOIN_SQL

HOUSEHOLD_FILTER_SQL = STAR_JOIN_SQL + "WHERE t.hshd_num = 1\n"

EXPLORE_SORT_SQL = (
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY commodity ASC NULLS FIRST, " + _TIE_BREAK
    + ") AS BIGINT) AS row_pos, *\nFROM (SELECT" + _EXPLORE_SELECT + _STAR_JOIN_FROM + ") AS listing\n"
)

EXPLORE_PAGE_SQL = (
    "SELECT * FROM (\nSELECT CAST(ROW_NUMBER() OVER (ORDER BY purchase ASC NULLS FIRST, "
    + _TIE_BREAK + ") AS BIGINT) AS row_pos, *\nFROM (SELECT" + _EXPLORE_SELECT
    + _STAR_JOIN_FROM + ") AS listing\n) AS numbered\nWHERE row_pos BETWEEN 1001 AND 2000\n"
)

EXPLORE_PAGE_COUNT_SQL = """
SELECT COUNT(*) AS total_records, CAST(CEIL(COUNT(*) / 1000.0) AS BIGINT) AS total_pages
""" + _STAR_JOIN_FROM

EXPLORE_REQUEST_SQL = (
    "SELECT numbered.*, totals.total_records, totals.total_pages FROM (\n"
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY basket_num ASC NULLS FIRST, " + _TIE_BREAK
    + ") AS BIGINT) AS row_pos, *\nFROM (SELECT" + _EXPLORE_SELECT + _STAR_JOIN_FROM
    + "WHERE t.hshd_num = 1) AS listing\n) AS numbered\nCROSS JOIN (\n"
    "SELECT COUNT(*) AS total_records, CAST(CEIL(COUNT(*) / 1000.0) AS BIGINT) AS total_pages"
    + _STAR_JOIN_FROM + "WHERE t.hshd_num = 1) AS totals\nWHERE row_pos BETWEEN 1001 AND 2000\n"
)

EXPLORE_EXPORT_SQL = (
    "SELECT CAST((pos - 1) // 1000 + 1 AS BIGINT) AS page_num,\n"
    "       CAST((pos - 1) % 1000 + 1 AS INTEGER) AS row_in_page,\n"
    "       * EXCLUDE (pos)\nFROM (\nSELECT ROW_NUMBER() OVER (ORDER BY " + _TIE_BREAK
    + ") AS pos, *\nFROM (SELECT" + _EXPLORE_SELECT + _STAR_JOIN_FROM + ") AS listing\n) AS numbered\n"
)

ORPHAN_LINES_SQL = """
SELECT 'household' AS kind, t.hshd_num AS key, COUNT(*) AS lines,
       CAST(SUM(t.spend) AS DECIMAL(22,2)) AS spend
FROM purchase_lines AS t
WHERE t.hshd_num IS NOT NULL
  AND t.hshd_num NOT IN (SELECT hshd_num FROM households)
GROUP BY t.hshd_num
UNION ALL
SELECT 'product' AS kind, t.product_num AS key, COUNT(*) AS lines,
       CAST(SUM(t.spend) AS DECIMAL(22,2)) AS spend
FROM purchase_lines AS t
WHERE t.product_num IS NOT NULL
  AND t.product_num NOT IN (SELECT product_num FROM products)
GROUP BY t.product_num
"""
