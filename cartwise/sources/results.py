"""Results that model jobs store for later reports.

Every run of a job writes to a ``run=<number>`` folder of its own below the shared
checkpoint folder, so nothing is replaced and a failed run leaves no visible rows. Readers
take the newest run.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.session import checkpoint_root
from cartwise.sources.sinks import read_csv_result


def _folder(spark: SparkSession, root: str, name: str) -> str:
    tables = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    # Spark gives every session a folder of its own below the one that it was told.
    shared = checkpoint_root(spark).rstrip("/").rsplit("/", 1)[0]
    return f"{shared}/cartwise-results/{tables}/{name}"


def new_result_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the next run stores result ``name`` for the tables under ``root``."""
    return f"{_folder(spark, root, name)}/run={time.time_ns()}"


def newest_result(spark: SparkSession, root: str, name: str, schema: T.StructType
                  ) -> DataFrame | None:
    """The latest stored result ``name`` for the tables under ``root``, if there is one."""
    with_run = T.StructType([*schema, T.StructField("run", T.LongType())])
    try:
        runs = read_csv_result(spark, _folder(spark, root, name), with_run)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = runs.agg(F.max("run")).first()[0]
    return None if newest is None else runs.where(F.col("run") == newest).drop("run")
