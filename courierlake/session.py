"""Session settings every job relies on, and the shared folder jobs write into.

Jobs write curated tables, landed snapshots and streaming checkpoints below the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage (HDFS, an object
store) so that a lost executor or a restarted driver finds the data again. Only a local-mode
session without that setting (a laptop, a test) gets a private temporary folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs depend on for correct results (UTC parsing) or for scale (AQE re-planning,
# skew splitting, partition coalescing). They only touch the session, never the cluster.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Of a key that a payload repeats, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Parquet timestamps are written as UTC instants.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings (idempotent) and make sure a checkpoint folder exists."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local-mode session gets a fresh temporary folder (and the setting is
    filled in); a cluster session raises, because a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs"
            )
        root = tempfile.mkdtemp(prefix="courierlake-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job (tables, checkpoints)."""
    return posixpath.join(checkpoint_root(spark), "courierlake", f"{purpose}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
