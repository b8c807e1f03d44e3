"""Properties that hold whatever the data: totals add up, plans stay in the JVM,
CSV splitting agrees with Python's csv writer."""

from __future__ import annotations

import csv
import io
import random

from cartwise.plans import explore
from cartwise.sources import tables


def test_star_join_count_equals_lines_with_both_dimensions(spark, sf001):
    lines = tables.purchase_lines(spark, sf001)
    known = (lines.join(tables.households(spark, sf001).select("hshd_num"), "hshd_num", "left_semi")
             .join(tables.products(spark, sf001).select("product_num"), "product_num", "left_semi"))
    assert explore.star_join(spark, sf001).count() == known.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
