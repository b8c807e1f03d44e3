"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwise.session import work_path


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of this run and read it back.

    What reads it later neither computes it again nor depends on the executors that did.
    ``batch_rows`` limits the rows that Spark hands to Python at a time meanwhile, which
    saves memory where rows hold whole texts.
    """
    path = work_path(df.sparkSession, name)
    conf = df.sparkSession.conf
    usual = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, str(batch_rows or usual))
    try:
        df.write.parquet(path)
    finally:
        conf.set(BATCH_ROWS, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)
