"""Where jobs keep checkpoints, topic folders and tables, and small path helpers.

Every job writes under the shared folder the cluster names in
``spark.checkpoint.dir``. A session without that setting gets a fresh private
folder only when it runs in local mode (tests, a laptop); on a cluster the
setting is required, since a machine-local folder would not survive the loss of
an executor or be visible to the other nodes.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and tables."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a shared folder (HDFS, object store) "
            "before running wordmill jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="wordmill-")
    spark.conf.set(CHECKPOINT_DIR_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the storage root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{storage_root(spark)}/wordmill/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table in a tables folder (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath, hpath.getFileSystem(conf)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty if it is absent."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and parents) if it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    fs.mkdirs(hpath)
