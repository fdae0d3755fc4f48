"""Shared working folders for jobs that cut lineage or keep streaming state.

Jobs write checkpoints, staged tables and streaming state below the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage, so this module never invents one there.  Only a local-mode
session without the setting gets a fresh temporary folder, which is the usual
case in tests and on a laptop.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    for getter in (lambda: spark.conf.get("spark.checkpoint.dir", None),
                   lambda: sc.getConf().get("spark.checkpoint.dir", None)):
        value = getter()
        if value:
            return value
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    root = _configured_dir(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running this job")
    root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def file_system(spark: SparkSession, path: str):
    """``path`` as Hadoop knows it, and its file system (local, HDFS or an object store)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    hadoop_path, files = file_system(spark, path)
    return bool(files.exists(hadoop_path))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    folder, files = file_system(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(folder)) if files.exists(folder) else []


def job_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tessera/{label}-{uuid.uuid4().hex[:12]}"


def write_cut(df: DataFrame, label: str = "cut") -> tuple[DataFrame, str]:
    """``cut_lineage`` that also returns the folder it wrote, for ``remove_cut``."""
    spark = df.sparkSession
    path = job_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def remove_cut(spark: SparkSession, path: str) -> None:
    """Delete a folder written by ``write_cut`` in this run once nothing reads it any more."""
    hadoop_path, files = file_system(spark, path)
    files.delete(hadoop_path, True)


def cut_lineage(df: DataFrame, label: str = "cut") -> DataFrame:
    """Write ``df`` as a table below the shared checkpoint folder and return it read back.

    The written table survives the loss of executors and ends the lineage,
    and unlike an eager ``checkpoint()`` it computes ``df`` only once.  The
    returned plan does not know how ``df`` was partitioned, so callers that
    rely on a partitioning re-establish it after the cut.
    """
    return write_cut(df, label)[0]
