"""A small hand-built star schema with orphans, padding, refunds and a blank label."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwise import schemas
from cartwise.operators import explore


@pytest.fixture()
def star(spark):
    d = dt.date
    lines = spark.createDataFrame([
        (100, 1, d(2020, 4, 1), 10, Decimal("3.00"), 1, None, 14, 2020),
        (100, 1, d(2020, 4, 1), 11, Decimal("2.00"), 1, None, 14, 2020),
        (100, 1, d(2020, 4, 1), 20, Decimal("5.00"), 2, None, 14, 2020),
        (101, 2, d(2020, 1, 2), 10, Decimal("4.00"), 1, None, 1, 2020),
        (101, 2, d(2020, 1, 2), 20, Decimal("1.00"), 1, None, 1, 2020),
        (102, 3, d(2020, 1, 1), 30, Decimal("10.00"), 1, None, 1, 2020),
        (103, 9, d(2020, 4, 1), 10, Decimal("6.00"), 1, None, 14, 2020),
        (104, 1, d(2020, 3, 31), 99, Decimal("-1.00"), -1, None, 13, 2020),
        (105, 1, d(2020, 3, 31), 40, Decimal("7.00"), 1, None, 13, 2020),
        (106, 3, d(2020, 1, 1), 20, Decimal("2.00"), 1, None, 1, 2020),
    ], schemas.TRANSACTIONS)
    households = spark.createDataFrame(
        [(h, l, None, None, None, None, None, None, None) for h, l in
         [(1, 1), (2, 0), (3, None), (4, 1)]], schemas.HOUSEHOLDS)
    products = spark.createDataFrame([
        (10, "FOOD", "DAIRY", None, None), (11, "FOOD", "DAIRY  ", None, None),
        (20, "FOOD", "PRODUCE", None, None), (30, "NON-FOOD", "TOYS", None, None),
        (40, "PHARMA", None, None, None),
    ], schemas.PRODUCTS)
    return lines, households, products


def test_star_join_and_page_count(star):
    listing = explore.star_join(*star)
    assert listing.count() == 8
    counts = explore.page_count(listing).first()
    assert (counts.total_records, counts.total_pages) == (8, 1)
    empty = explore.page_count(explore.household_filter(listing, "77")).first()
    assert (empty.total_records, empty.total_pages) == (0, 0)


def test_household_filter_cases(star):
    listing = explore.star_join(*star)
    assert explore.household_filter(listing, " 1 ").count() == 4
    for argument in ("abc", "-1", ""):
        assert explore.household_filter(listing, argument).count() == 8


def test_orphan_lines(star):
    out = {(r.kind, r.key): (r.lines, r.spend) for r in explore.orphan_lines(*star).collect()}
    assert out == {("household", 9): (1, Decimal("6.00")), ("product", 99): (1, Decimal("-1.00"))}
