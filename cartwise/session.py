"""Spark session settings and the shared work folder.

Jobs that write (snapshots, exports, stream state) put their output under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
must be shared storage and must already be set. Only a local-mode session with
no folder set gets a fresh private one, so that tests and single-machine runs
work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the jobs in this package, whatever the cluster size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (distinct household-weeks) can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    # Remove reliable checkpoint files once their DataFrames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "cartwise",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a private one only for local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared storage "
            "(for example with SparkContext.setCheckpointDir) before running jobs"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartwise-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "cartwise", *parts, uuid.uuid4().hex])
