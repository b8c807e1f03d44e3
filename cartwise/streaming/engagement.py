"""Weekly engagement kept current while purchase lines stream in.

No watermark applies: a late line counts toward the week it names, exactly
as in the batch report.

Each micro-batch is first summed per (week, household) with map-side
partial aggregation, so a hot household (a shared store card) reaches the
shuffle as one row per week and task. Those household-weeks are compared
with the household-weeks already seen, kept as a Parquet table partitioned
by week (so a batch reads only the weeks it touches):

* a household-week not seen before, with a household, is a newly active household;
* a household-week (null household included) whose first non-null spend
  arrives now is a new group for the per-household average.

The per-week deltas are folded into the weekly table (one row per week),
which is written whole as a new snapshot after every micro-batch. Every
output of batch ``b`` goes to its own ``batch_id=b`` / ``batch=b`` folder in
overwrite mode and reads only what earlier batches committed, so a replayed
batch reproduces the same result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.streaming.snapshots import SnapshotLog

WEEK = ["year", "week_num"]
# Tasks that share the writing of one week.
WEEK_WRITERS = 8
WEEKLY_STATE = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("week_num", T.IntegerType()),
    T.StructField("total_spend", T.DecimalType(22, 2)),
    T.StructField("active_households", T.LongType()),
    T.StructField("spend_groups", T.LongType()),
])
SEEN = T.StructType([
    T.StructField("hshd_num", T.LongType()),
    T.StructField("has_spend", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("week_num", T.IntegerType()),
])


def week_code() -> Column:
    """A line's week as one number, year * 100 + week."""
    return F.col("year") * 100 + F.col("week_num")


def household_week_totals(lines: DataFrame) -> DataFrame:
    """Per (week, household-or-null): summed spend and whether any spend is non-null."""
    return lines.groupBy(*WEEK, "hshd_num").agg(
        F.sum("spend").alias("spend"),
        (F.count("spend") > 0).alias("has_spend"),
    )


def _seen_before(spark: SparkSession, seen_dir: str, batch_id: int, weeks: list[int]
                 ) -> DataFrame:
    """Household-weeks that earlier batches saw in ``weeks`` (year * 100 + week)."""
    try:
        seen = spark.read.schema(SEEN).parquet(seen_dir)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":  # nothing seen yet
            raise
        seen = spark.createDataFrame([], SEEN)
    return (seen.where((F.col("batch_id") < batch_id) & week_code().isin(weeks))
            .groupBy(*WEEK, "hshd_num").agg(F.max("has_spend").alias("had_spend")))


def classify_household_weeks(totals: DataFrame, seen: DataFrame) -> DataFrame:
    """Each of the batch's household-weeks with whether, and with what spend
    flag, it was seen before."""
    t, s = totals.alias("t"), seen.alias("s")
    same_key = ((F.col("t.year") == F.col("s.year")) & (F.col("t.week_num") == F.col("s.week_num"))
                & F.col("t.hshd_num").eqNullSafe(F.col("s.hshd_num")))
    joined = t.join(s, same_key, "left").select(
        F.col("t.year").alias("year"), F.col("t.week_num").alias("week_num"),
        F.col("t.hshd_num").alias("hshd_num"), F.col("t.spend").alias("spend"),
        F.col("t.has_spend").alias("has_spend"),
        F.col("s.had_spend").isNotNull().alias("was_seen"),
        F.coalesce(F.col("s.had_spend"), F.lit(False)).alias("had_spend"),
    )
    return joined


def batch_deltas(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-week deltas, household-weeks to add to the seen table) for one batch."""
    new_active = F.col("hshd_num").isNotNull() & ~F.col("was_seen")
    new_group = F.col("has_spend") & ~F.col("had_spend")
    deltas = joined.groupBy(*WEEK).agg(
        F.sum("spend").alias("d_spend"),
        F.count_if(new_active).alias("d_active"),
        F.count_if(new_group).alias("d_groups"),
    )
    additions = joined.where(~F.col("was_seen") | new_group).select(
        *WEEK, "hshd_num", (F.col("has_spend") | F.col("had_spend")).alias("has_spend"))
    return deltas, additions


def fold_deltas(weekly: DataFrame, deltas: DataFrame) -> DataFrame:
    """Weekly state plus one batch's deltas (a small full outer join on the week)."""
    joined = weekly.join(deltas, WEEK, "full_outer")
    spend = F.when(F.col("total_spend").isNull(), F.col("d_spend")).when(
        F.col("d_spend").isNull(), F.col("total_spend")
    ).otherwise(F.col("total_spend") + F.col("d_spend"))
    return joined.select(
        *WEEK,
        spend.cast("decimal(22,2)").alias("total_spend"),
        (F.coalesce("active_households", F.lit(0)) + F.coalesce("d_active", F.lit(0)))
        .cast("long").alias("active_households"),
        (F.coalesce("spend_groups", F.lit(0)) + F.coalesce("d_groups", F.lit(0)))
        .cast("long").alias("spend_groups"),
    )


def weekly_report(state: DataFrame) -> DataFrame:
    """The engagement table from the weekly state."""
    return state.select(
        *WEEK, "total_spend", "active_households",
        F.try_divide(F.col("total_spend").cast("double"),
                     F.col("spend_groups").cast("double")).alias("avg_spend"),
    ).orderBy(*WEEK)


def run_weekly_stream(spark: SparkSession, lines: DataFrame, state_dir: str,
                      trigger: dict | None = None) -> DataFrame:
    """Run the stream until the available input is processed; return the report.

    ``lines`` is a streaming DataFrame of purchase lines. Restarting with the
    same ``state_dir`` resumes from its checkpoint.
    """
    log = SnapshotLog(spark, f"{state_dir}/weekly")
    seen_dir = f"{state_dir}/seen"
    empty = spark.createDataFrame([], WEEKLY_STATE)

    def fold(batch: DataFrame, batch_id: int) -> None:
        # Read the seen table once, before this batch adds to it.
        totals = household_week_totals(batch).persist()
        weeks = [row.week for row in totals.select(week_code().alias("week"))
                 .where("week is not null").distinct().collect()]
        joined = classify_household_weeks(
            totals, _seen_before(spark, seen_dir, batch_id, weeks)).persist()
        joined.count()
        deltas, additions = batch_deltas(joined)
        (additions.repartition(*WEEK, F.pmod(F.hash("hshd_num"), F.lit(WEEK_WRITERS)))
         .write.mode("overwrite").partitionBy(*WEEK)
         .parquet(f"{seen_dir}/batch_id={batch_id}"))
        previous = log.read(log.latest_before(batch_id), empty)
        log.write(batch_id, fold_deltas(previous, deltas))
        joined.unpersist()
        totals.unpersist()

    query = (
        lines.writeStream.foreachBatch(fold)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return weekly_report(log.current(empty))
