"""Session helpers: a configured SparkSession and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC day boundaries, adaptive execution with
# skew-join splitting, no web UI, and a disk-backed streaming state store.
_BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (for example every vote_id already stored) lives on local disk of
    # the executors and in the checkpoint, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "textlab", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(_BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, fitted models and streaming progress live below it, so that they
    survive the loss of any executor. The setting must be present; a job never falls
    back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh folder of its
        # own serves the same purpose.
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="textlab-"))
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Use ``path`` as the checkpoint folder only when the session names none."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_path(spark: SparkSession, kind: str, name: str) -> str:
    """A fresh folder below the shared folder for one write of ``name``."""
    return f"{shared_dir(spark)}/textlab/{kind}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                key: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and return the table read back.

    Reading the written table back cuts the lineage, so later steps never recompute
    the inputs after an executor is lost. With ``key`` the table is range-partitioned
    and sorted on it, so each file covers one key range and Parquet statistics let a
    lookup by key skip the other files and row groups. What the executors shuffled for the
    write is of no further use, and is removed from their disks at once.
    """
    spark = df.sparkSession
    path = output_path(spark, "tables", name)
    if key is not None:
        df = df.repartitionByRange(key).sortWithinPartitions(key)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    kept = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        writer.parquet(path)
    finally:
        if kept is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, kept)
    # Read back with the written schema: an empty result leaves no data file to infer it from.
    return spark.read.schema(df.schema).parquet(path)
