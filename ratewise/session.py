"""Session construction and the shared working folder.

Every job that writes an artifact, or cuts lineage with ``checkpoint()``, writes under the
folder the cluster names in ``spark.checkpoint.dir``. A folder of our own is created only when
the session has none, which is the case for local runs and tests.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (one entry per review or user) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "ratewise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    ``master`` and ``shuffle_partitions`` are left to ``spark-submit`` when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ratewise-checkpoint-")
    logging.getLogger(__name__).warning(
        "spark.checkpoint.dir is not set; using the local folder %s", local)
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ratewise/{job}/{uuid.uuid4().hex}"
