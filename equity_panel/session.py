"""Session helpers: building a session and locating shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "equity_panel", conf: dict | None = None) -> SparkSession:
    """Returns a session with the settings the pipeline assumes.

    On a cluster leave ``master`` unset and pass ``spark.checkpoint.dir`` (a
    shared folder) and a ``spark.sql.shuffle.partitions`` sized for the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session without one is an error, since a machine-local folder is
    not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="equity-panel-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/equity_panel_runs/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def subfolders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """The folders in ``path`` whose names match a glob ``pattern``, by name; none if there is no such path."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, pattern)) or []
    return sorted(f"{path.rstrip('/')}/{f.getPath().getName()}" for f in found if f.isDirectory())
