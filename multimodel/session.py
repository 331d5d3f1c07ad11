"""Session settings and the shared folder that jobs write their tables to.

Jobs never write to a machine-local folder. Every output lands under the folder the cluster names in
``spark.checkpoint.dir`` (read from the running session), unless the caller passes a location.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and partition counts at run
# time, splits skewed join partitions, and broadcasts a side only once its measured size is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark remove the checkpoint files of traversal rounds once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "multimodel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output, as set in ``spark.checkpoint.dir``."""
    try:
        context = spark.sparkContext
        folder = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    except Exception:  # a Spark Connect session exposes only its configuration
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so that no run overwrites what another reads."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_folder(spark)}/multimodel/{name}/{stamp}-{uuid.uuid4().hex[:12]}"
