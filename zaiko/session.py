"""Spark session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution re-plans
# joins from measured sizes, coalesces small shuffle partitions and splits
# skewed ones; UTC keeps upload timestamps stable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = "local[*]", app_name: str = "zaiko", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied.

    ``master=None`` leaves the master to spark-submit or the cluster defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh private folder, which is then registered as the
    checkpoint folder so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if configured:
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="zaiko-shared-")
    context.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new path below the shared folder for one run's outputs; Spark's writers create it."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
