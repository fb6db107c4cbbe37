"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every session running these jobs should carry: UTC session clock (times in the
# tables carry no zone; the jobs do not depend on it), adaptive execution for skewed keys and
# small partitions, and RocksDB for streaming state, which the late-inclusive running
# windows keep for every hour ever seen.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "parkwatch",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests (no web UI).

    ``checkpoint_dir`` is used only when the session's configuration names no
    ``spark.checkpoint.dir`` of its own.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    That is ``spark.checkpoint.dir``, else the folder given to ``setCheckpointDir``. A local
    session that names none gets one under its warehouse folder. On a cluster such a folder
    might be on one machine only, so there the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/parkwatch-checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root or context.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run's tables."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
