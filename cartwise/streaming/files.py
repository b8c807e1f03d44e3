"""Loading landing files as they arrive.

Each micro-batch of new files is loaded as the upload job loads a folder:
transaction records are written to the batch's own folder of the fact
table's append area, rejected records to the batch's quarantine folder, and
household and product records are upserted into new dimension snapshots.
Every output of batch ``b`` lives under a ``batch_id=b`` folder written in
overwrite mode, so a replayed batch replaces its own output and never
doubles a record; the stream checkpoint records which files were taken.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.operators import dimensions
from cartwise.plans.ingest import landing_changes
from cartwise.session import checkpoint_root
from cartwise.sources import landing as src
from cartwise.streaming.snapshots import SnapshotLog


def landing_folder_stream(spark: SparkSession, folder: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder as a stream of files, oldest first, with the landing schema."""
    binary_file = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (spark.readStream.format("binaryFile").schema(binary_file)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder)
    return files.select("path", F.col("modificationTime").alias("modification_time"),
                        "length", "content")


def run_file_stream(spark: SparkSession, landing: DataFrame, stored_households: DataFrame,
                    stored_products: DataFrame, out_dir: str, trigger: dict | None = None
                    ) -> DataFrame:
    """Load a stream of landing files; return the appended transaction records.

    ``landing`` is a streaming DataFrame with the landing schema.
    """
    logs = {"households": SnapshotLog(spark, f"{out_dir}/households"),
            "products": SnapshotLog(spark, f"{out_dir}/products")}
    stored = {"households": stored_households, "products": stored_products}

    def load(batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(spark)
        records = src.raw_records(src.routed_files(batch)).checkpoint(eager=True)
        accepted = src.accepted_transactions(records).select(
            "path", "line_no", *schemas.TRANSACTION_COLUMNS)
        accepted.write.mode("overwrite").parquet(f"{out_dir}/transactions/batch_id={batch_id}")
        src.rejects(records).write.mode("overwrite").parquet(
            f"{out_dir}/rejects/batch_id={batch_id}")
        for table, log in logs.items():
            key = schemas.TABLE_KEYS[table]
            previous = log.read(log.latest_before(batch_id), stored[table])
            log.write(batch_id, dimensions.upsert(previous, landing_changes(records, table), key))

    query = (
        landing.writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return appended_records(spark, out_dir)


def appended_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """All transaction records the stream has appended so far."""
    schema = "path string, line_no bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.TRANSACTIONS.fields)
    try:
        out = spark.read.schema(schema).parquet(f"{out_dir}/transactions")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":  # no batch has run yet
            raise
        return spark.createDataFrame([], schema)
    return out.select("path", "line_no", *schemas.TRANSACTION_COLUMNS)


def current_dimension(spark: SparkSession, out_dir: str, table: str, stored: DataFrame
                      ) -> DataFrame:
    return SnapshotLog(spark, f"{out_dir}/{table}").current(stored)
