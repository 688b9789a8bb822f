"""Where jobs put the tables and scratch data they write.

Job output must outlive any single executor, so it goes under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local temporary folder. Only a
local-mode session with no checkpoint folder gets a private one, as in tests.
"""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach.

    Reads ``spark.checkpoint.dir``; when it is unset on a local-mode session, a private
    folder is created and set. A cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; jobs need a shared folder to write to")
        configured = tempfile.mkdtemp(prefix="tarmac-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, asked of the Hadoop file system that serves it (no Spark job)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, sorted."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop_path)
    return sorted(s.getPath().toString() for s in found or [])


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme, as the catalog stores locations."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller made itself in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tarmac/{name}-{uuid.uuid4().hex[:12]}"


def release_finished(spark: SparkSession) -> None:
    """Frees what finished queries still hold: their plans, generated classes and shuffle files.

    Spark lets go of them when the JVM collects their plans, which a job of many small queries may wait long for.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def passing_scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A folder path as of ``scratch_dir`` whose files go at the end, with shuffle files no longer in use.

    Spark removes the shuffle files of a finished query when the JVM collects its plan.
    """
    path = scratch_dir(spark, name)
    yield path
    delete_folder(spark, path)
    release_finished(spark)
