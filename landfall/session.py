"""Session settings and scratch space shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings every job relies on. Times are UTC instants; repeated JSON
# keys keep their last value; adaptive execution re-plans shuffles at run time
# and splits skewed join partitions.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and job-owned tables.

    Taken from ``spark.checkpoint.dir``. Only when the session names none and
    runs in local mode (a local run or a test) is a fresh local folder created
    and registered; on a cluster a machine-local folder would not be shared,
    so the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="landfall-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the shared folder for one job run."""
    root = shared_dir(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
