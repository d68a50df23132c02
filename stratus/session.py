"""Session settings every job relies on, and where a job keeps its files."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.stratus.workspace"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Make calendar dates and timestamp text UTC, whatever the caller's session zone was."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for tables, lake objects and stream checkpoints.

    ``spark.stratus.workspace`` wins; otherwise the session's warehouse folder is used, which on a
    cluster is the shared location the catalog already writes managed tables to.
    """
    root = _conf(spark, WORKSPACE_CONF)
    if not root:
        root = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = root.rstrip("/") + "/stratus"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``); set under the workspace if unset."""
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        root = workspace_root(spark) + "/checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def file_system(spark: SparkSession, folder: str):
    """A maker of paths and the file system that holds ``folder``, as the cluster reaches it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path, path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, folder: str) -> bool:
    path, fs = file_system(spark, folder)
    return fs.exists(path(folder))


def run_label(prefix: str) -> str:
    """A unique, sortable label for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}_{stamp}_{uuid.uuid4().hex[:8]}"
