"""Session settings and the shared work folder.

Tables written by the jobs live in the folder the cluster names in ``spark.checkpoint.dir``: it is
shared by all executors, so a lost executor never takes written data with it. The library reads that
setting and never sets it; on a single machine (``local`` master) with no folder named, a fresh folder
under the system temporary directory is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBFOLDER = "quotemill"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="quotemill-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared work folder."""
    return f"{work_root(spark)}/{WORK_SUBFOLDER}/{name}-{uuid.uuid4().hex[:12]}"


def recommended_settings() -> dict[str, str]:
    """Settings the jobs are designed for: adaptive execution re-plans joins and partition counts
    from runtime sizes, splits skewed join partitions, and converts a join to a broadcast only when a
    side measures below the broadcast threshold."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def apply_recommended_settings(spark: SparkSession) -> None:
    """Set :func:`recommended_settings` on a session."""
    for key, value in recommended_settings().items():
        spark.conf.set(key, value)
