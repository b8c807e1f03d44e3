"""Explore listing: joins, filter, sort, pages and counts."""

from __future__ import annotations

import pandas as pd
import pytest

from cartwise import schemas
from cartwise.operators import explore as ops
from cartwise.operators.ordering import top_k
from cartwise.plans import explore as plans
from cartwise.sources import tables
from tests.conftest import assert_same_rows, duckdb_query

ORACLE_CASES = [
    (plans.star_join, plans.STAR_JOIN_SQL),
    (plans.household_filter, plans.HOUSEHOLD_FILTER_SQL),
    (plans.explore_sort, plans.EXPLORE_SORT_SQL),
    (plans.explore_page, plans.EXPLORE_PAGE_SQL),
    (plans.explore_page_count, plans.EXPLORE_PAGE_COUNT_SQL),
    (plans.explore_request, plans.EXPLORE_REQUEST_SQL),
    (plans.explore_export, plans.EXPLORE_EXPORT_SQL),
    (plans.orphan_lines, plans.ORPHAN_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, root).toPandas(), duckdb_query(root, sql))


@pytest.mark.parametrize("argument,expected", [
    (" 1 ", 1), ("1", 1), ("abc", None), ("-1", None), ("", None), (None, None),
    ("１２", None), ("+3", None),
])
def test_household_argument(argument, expected):
    assert ops.parse_household_argument(argument) == expected


def _listing(spark, root):
    return ops.star_join(tables.purchase_lines(spark, root), tables.households(spark, root),
                         tables.products(spark, root))


def test_pages_concatenate_to_sorted_listing(spark, sf001):
    listing = _listing(spark, sf001)
    whole = ops.explore_sort(listing, "DEPARTMENT").orderBy("row_pos").limit(3000).toPandas()
    pages = [ops.explore_page(listing, "DEPARTMENT", p).orderBy("row_pos").toPandas()
             for p in (1, 2, 3)]
    joined = pd.concat(pages, ignore_index=True)
    assert list(joined["row_pos"]) == list(range(1, 3001))
    assert_same_rows(joined, whole, ordered=True)


def test_page_below_one_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        ops.explore_page(_listing(spark, sf001), "HSHD_NUM", 0)


def test_page_past_end_is_empty(spark, sf0001):
    listing = _listing(spark, sf0001)
    assert ops.explore_page(listing, "HSHD_NUM", 10_000).count() == 0


def test_unknown_sort_falls_back_to_household(spark, sf0001):
    listing = _listing(spark, sf0001)
    a = ops.explore_page(listing, "bogus", 1).toPandas()
    b = ops.explore_page(listing, "HSHD_NUM", 1).toPandas()
    assert_same_rows(a, b, ordered=True)


def test_filter_reaches_the_fact_scan(spark, sf001):
    listing = ops.filtered_listing(tables.purchase_lines(spark, sf001),
                                   tables.households(spark, sf001),
                                   tables.products(spark, sf001), " 1 ")
    plan = listing._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(hshd_num), EqualTo(hshd_num,1)" in plan


def test_no_job_runs_before_the_join(spark, sf001, monkeypatch):
    inputs = (tables.purchase_lines(spark, sf001), tables.households(spark, sf001),
              tables.products(spark, sf001))
    for action in ("count", "collect", "first"):
        monkeypatch.setattr(type(inputs[0]), action, lambda df: pytest.fail("a job ran"))
    ops.star_join(*inputs)


def test_export_pages_equal_served_pages(spark, sf001, scratch):
    listing = _listing(spark, sf001)
    out = ops.explore_export(listing, f"{scratch}/export")
    exported = spark.read.parquet(out).where("page_num = 2").orderBy("row_in_page").toPandas()
    served = ops.explore_page(listing, "HSHD_NUM", 2).orderBy("row_pos").toPandas()
    assert list(exported["row_in_page"]) == list(range(1, 1001))
    assert_same_rows(exported.drop(columns=["page_num", "row_in_page"]),
                     served.drop(columns=["row_pos"]), ordered=True)
    stored = ops.exported_page(spark.read.parquet(out), 2)
    assert_same_rows(stored.orderBy("row_pos").toPandas(), served, ordered=True)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(page_num,2)" in plan and "Sort" not in plan and "Exchange" not in plan
    with pytest.raises(ValueError):
        ops.exported_page(spark.read.parquet(out), 0)


def test_top_k_of_many_partitions_equals_plain_top_k(spark, sf001):
    listing = _listing(spark, sf001).repartition(80)
    order = ops.sort_order("COMMODITY")
    plain = listing.orderBy(*order).limit(1500).toPandas()
    narrowed = top_k(listing, order, 1500).orderBy(*order).toPandas()
    assert_same_rows(narrowed, plain, ordered=True)


def test_a_page_sorts_only_rows_up_to_its_last_value(spark):
    rows = spark.createDataFrame([(None, 1), (1, 2), (2, 3), (2, 4), (3, 5)], "a int, b int")

    def kept(count: int) -> list[int]:
        return sorted(r.b for r in ops.first_by_column(rows, "a", count).collect())

    assert [kept(n) for n in (1, 2, 3, 4, 9)] == [[1], [1, 2], [1, 2, 3, 4], [1, 2, 3, 4],
                                                  [1, 2, 3, 4, 5]]


def test_attributes_are_looked_up_after_the_sort(spark, sf0001, monkeypatch):
    homes, goods = tables.households(spark, sf0001), tables.products(spark, sf0001)
    sorted_columns, number_rows = [], ops.number_rows
    monkeypatch.setattr(ops, "number_rows", lambda df, *rest: (
        sorted_columns.append(set(df.columns)), number_rows(df, *rest))[1])
    attributes = {*schemas.HOUSEHOLD_COLUMNS[1:], *schemas.PRODUCT_COLUMNS[1:]}

    def check(homes, kept):
        listing = ops.star_join(tables.purchase_lines(spark, sf0001), homes, goods)
        whole, narrow = (ops.explore_sort(listing, "COMMODITY", tables_).toPandas()
                         for tables_ in ([], [homes, goods]))
        assert_same_rows(narrow, whole)
        assert sorted_columns[-1] & attributes == kept

    check(homes, {"commodity"})
    # A household that is stored twice doubles its lines; its attributes stay with them.
    check(homes.union(homes.limit(1)), {"commodity", *schemas.HOUSEHOLD_COLUMNS[1:]})
    monkeypatch.setattr(ops, "BROADCAST_ROWS", 1)
    check(homes, attributes)
