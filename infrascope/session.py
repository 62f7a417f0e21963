"""Session settings and shared-folder helpers.

Jobs that cut lineage or persist an intermediate table write into the folder
the cluster names in ``spark.checkpoint.dir``. A local session without that
setting gets a fresh private folder; a cluster session without it is an error,
because a machine-local folder is invisible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on; callers building their own session should
# keep adaptive execution on so skewed and small joins are re-planned at run
# time from measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "infrascope", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a new private folder, which is then
    registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        sc.setCheckpointDir(base)
        return (sc.getCheckpointDir() or base).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="infrascope-ckpt-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
