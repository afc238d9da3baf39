"""Session construction and the location of published tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "cinerank.store"


def build_session(master: str = "local[*]", app_name: str = "cinerank", **conf: str) -> SparkSession:
    """A session with adaptive execution on and a UTC session clock.

    Cluster deployments normally get their session from spark-submit; this helper
    is for local runs and tests.  Extra settings are passed as keyword arguments
    with dots replaced by double underscores, or through ``conf``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _local_folder(spark: SparkSession) -> str:
    """A temporary folder, where all executors run on this machine; elsewhere each would see its own disk."""
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError(f"set spark.checkpoint.dir or {STORE_CONF} to a folder that all executors share")
    return tempfile.mkdtemp(prefix="cinerank-ckpt-")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Where
    neither is set, a local session gets a fresh folder, so that ``DataFrame.checkpoint``
    and ALS checkpointing work; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _local_folder(spark)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    """Folder that holds published tables, exports, quarantines and stream checkpoints.

    ``cinerank.store`` wins when set; otherwise a ``cinerank-store`` folder inside the
    shared checkpoint folder is used, never a machine-local temporary path on a cluster.
    """
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = checkpoint_dir(spark)
    return configured.rstrip("/") + "/cinerank-store"


def store_path(spark: SparkSession, name: str) -> str:
    """Path of one named table in the store."""
    return f"{store_root(spark)}/{name}"


def tables_home(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Store folder ``name`` of what belongs to the tables of one folder, so that two folders never share it."""
    return store_path(spark, f"{name}-{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:12]}")
