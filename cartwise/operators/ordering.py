"""Positions in a total order, computed without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row to a single
task. Here the rows are range-partitioned and sorted instead; each partition
numbers its own rows, a per-partition count (one row per partition) gives the
offsets, and those offsets are broadcast back. The sorted data is
checkpointed first so that the counting pass and the numbering pass see the
same partitions, and so that a lost executor does not force a re-sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import checkpoint_root

_PART = "_cw_part"
_MONO = "_cw_mono"
_OFFSET = "_cw_offset"


def number_rows(df: DataFrame, order: list[Column], pos_col: str = "row_pos") -> DataFrame:
    """Return ``df`` with a 1-based bigint ``pos_col`` following ``order``.

    ``order`` must be a total order up to identical rows. The result is
    range-partitioned in that order.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_cw_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_cw_n").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local_index = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    # One offset row per partition of the sorted data, so the broadcast side is
    # bounded by the partition count, not by the data.
    numbered = ordered.join(F.broadcast(offsets), _PART).withColumn(
        pos_col, (F.col(_OFFSET) + local_index + F.lit(1)).cast("long")
    )
    return numbered.drop(_PART, _MONO, _OFFSET)


# Tasks that merge the partitions' best rows before the last one does.
MERGE_TASKS = 64
_LOW_33_BITS = (1 << 33) - 1


def _best_of_partitions(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each partition."""
    return (df.sortWithinPartitions(*order)
            .withColumn("_cw_i", F.monotonically_increasing_id().bitwiseAND(_LOW_33_BITS))
            .where(F.col("_cw_i") < k).drop("_cw_i"))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The rows at the first ``k`` positions of ``order`` (identical ties aside).

    A plain ``orderBy().limit(k)`` sends every partition's best ``k`` rows to one task.
    Here ``MERGE_TASKS`` tasks narrow them first, so the last one gets as many rows
    however many partitions there are.
    """
    merged = _best_of_partitions(df, order, k).repartition(MERGE_TASKS)
    return _best_of_partitions(merged, order, k).orderBy(*order).limit(k)


def slice_in_order(df: DataFrame, order: list[Column], start: int, count: int,
                   pos_col: str = "row_pos") -> DataFrame:
    """Rows at 1-based positions ``start .. start + count - 1`` of ``order``.

    Only the best ``start + count - 1`` rows are kept (:func:`top_k`), so this
    suits shallow slices such as the first pages of a listing.
    """
    skip = start - 1
    page = top_k(df, order, start + count - 1).orderBy(*order).offset(skip).limit(count)
    return page.withColumn(
        pos_col, (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("long")
    )
