"""Spark session settings and shared folders for tillflow jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: ANSI conversions, adaptive execution with skew
# handling, Arrow batches small enough to hold whole receipt files, and no
# constraint propagation (the staging projections carry dozens of aliased
# array expressions, for which inferring constraints takes minutes and adds
# no useful filter). Streaming state lives in RocksDB with changelog
# checkpoints: the hourly revenue stream keeps one row per receipt ever seen,
# more than executor memory holds, and each trigger then uploads only the
# changed keys. (A checkpoint keeps the store it was started with.)
RECOMMENDED_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8388608b",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tillflow",
                  extra: dict[str, str] | None = None, driver_memory: str = "16g") -> SparkSession:
    """A local session with the recommended settings (for local runs and tests)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false").config("spark.driver.memory", driver_memory))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Settings a job sets on the session it is given.
JOB_CONF = {"spark.sql.constraintPropagation.enabled": "false"}
# Settings a job changes only while they still hold Spark's default: whole files
# travel to the parser in Arrow batches of at most this many rows and, but for the
# last file, bytes (the defaults let every worker hold 64 MB of files several times),
# and new streaming queries keep their state in RocksDB. A restarted query keeps the
# store its checkpoint records.
JOB_DEFAULTS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "256"),
    "spark.sql.execution.arrow.maxBytesPerBatch": ("67108864b", "8388608b"),
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": ("false", "true"),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` and :data:`JOB_DEFAULTS` to a session; returns it."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, (default, value) in JOB_DEFAULTS.items():
        if spark.conf.get(key, default) == default:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    This is ``spark.checkpoint.dir`` as the cluster names it. Where it is unset,
    a ``_checkpoints`` folder under the warehouse (``spark.sql.warehouse.dir``,
    shared storage on a cluster) is used and set on the session.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not conf:
        conf = f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate tables."""
    return f"{checkpoint_root(spark)}/tillflow-work/{label}-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession) -> str:
    """Folder for target tables: ``spark.sql.warehouse.dir``."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_schema_dir(spark: SparkSession, label: str) -> str:
    """A fresh schema folder under the warehouse, used when a job is run on its own."""
    return f"{warehouse_root(spark)}/tillflow/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a storage failure is an error, not a no."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (work tables)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
