"""Streaming jobs equal their batch versions, across batches and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from cartwise.sources import tables


def _split(df, folder, parts, order_col=None):
    """Write ``df`` as ``parts`` separate Parquet folders part0, part1, ...

    Without ``order_col`` rows are spread by hash, so arrival order is unrelated
    to week order (late lines included); with it, parts follow that column.
    """
    if order_col is None:
        bucket = F.abs(F.hash(*df.columns)) % parts
    else:
        bucket = F.ntile(parts).over(Window.orderBy(order_col)) - 1
    tagged = df.withColumn("_part", bucket).cache()
    for p in range(parts):
        (tagged.where(F.col("_part") == p).drop("_part")
         .coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p}"))


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def test_batch_deltas_count_first_sightings_only(spark):
    from decimal import Decimal
    from cartwise.streaming.engagement import batch_deltas, classify_household_weeks
    totals = spark.createDataFrame(
        [(2020, 1, 5, Decimal("3.00"), True),    # seen before without spend
         (2020, 1, 6, Decimal("1.00"), True),    # new household
         (2020, 1, None, Decimal("2.00"), True),  # null-household group, seen with spend
         (2020, 2, 5, None, False)],             # new week for 5, no spend yet
        "year int, week_num int, hshd_num bigint, spend decimal(22,2), has_spend boolean")
    seen = spark.createDataFrame(
        [(2020, 1, 5, False), (2020, 1, None, True)],
        "year int, week_num int, hshd_num bigint, had_spend boolean")
    deltas, additions = batch_deltas(classify_household_weeks(totals, seen))
    got = {(r.year, r.week_num): (r.d_spend, r.d_active, r.d_groups) for r in deltas.collect()}
    assert got == {(2020, 1): (Decimal("6.00"), 1, 2), (2020, 2): (None, 1, 0)}
    added = {(r.week_num, r.hshd_num, r.has_spend) for r in additions.collect()}
    assert added == {(1, 5, True), (1, 6, True), (2, 5, False)}
