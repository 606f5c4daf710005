"""Spark session settings and the shared scratch folder.

Jobs that write tables (stores, quarantine, trend tables, stream sinks) put
them below the folder the cluster names in ``spark.checkpoint.dir``, so the
files outlive any single executor. Only a session on a local master may leave
that setting out; it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs are written for: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting, stream state kept in RocksDB
# (on local disk, committed to the checkpoint as changelogs) rather than on the
# JVM heap, since the trend stream remembers every post id it has counted, and
# no local web server.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "jobtide",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Session with the library's defaults; extra ``conf`` entries win.

    The number of shuffle partitions is the cluster's own unless given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh local one only when unset on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured and not re.match(r"local(\[|$)", sc.master):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="jobtide-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "jobtide", f"{name}-{uuid.uuid4().hex[:12]}")


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir/name`` when a folder is given, else a fresh scratch folder."""
    if out_dir:
        return os.path.join(out_dir, name)
    return scratch_path(spark, name)
