"""Spark session settings and the shared work folder.

Jobs that write tables or cut lineage put their files under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage (HDFS, object store); nothing is written to an executor's local
disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Defaults for a job session. AQE re-plans joins and shuffle sizes at run time
# and splits skewed join partitions (one hub files a tenth of all sheets).
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "fleetpay", **conf: str) -> SparkSession:
    """Create or get a session with the job defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local-mode session (tests, a laptop), a
    fresh temporary folder is made and set; on a cluster a missing setting is an
    error, because a machine-local folder would not survive losing an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fleetpay jobs")
    root = tempfile.mkdtemp(prefix="fleetpay-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder; Spark makes it on the first write."""
    root = checkpoint_root(spark)
    return f"{root}/fleetpay-runs/{job}/{uuid.uuid4().hex}"
