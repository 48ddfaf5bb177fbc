"""Session settings and the shared working folder.

Jobs that write files (sinks, stream checkpoints, round trips) place them under
the folder named by ``spark.checkpoint.dir``.  On a cluster that setting names
shared storage and must be set by whoever starts the session; only a local
session without it gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job here relies on: UTC session time (all times are instants),
# adaptive execution (runtime coalescing, skew-join splitting, runtime
# broadcast only below the size threshold), and RocksDB for keyed stream state.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "runnel",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of an already running session
            pass


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new private folder, which is
    recorded in the setting so every later job of the session uses it.  A
    cluster session without it is an error: a machine-local folder would not be
    visible to the executors that write into it.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage before running this job")
    folder = tempfile.mkdtemp(prefix="runnel-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared folder for one job run."""
    return os.path.join(shared_folder(spark), "jobs", f"{name}-{uuid.uuid4().hex[:12]}")
