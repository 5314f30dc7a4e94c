"""Materialising intermediate results in shared storage.

Long jobs cut their lineage by writing an intermediate table once and
reading it back. The table goes under the cluster's checkpoint directory
(``spark.checkpoint.dir``), which every executor can reach, so a lost
executor costs only the tasks it was running. Only a local session with no
checkpoint directory gets a private temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def staging_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for intermediate tables"
            )
        root = tempfile.mkdtemp(prefix="feedgate-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the staging root."""
    return f"{staging_root(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return a scan of the written table."""
    spark = df.sparkSession
    path = new_path(spark, name)
    remove_at_exit(spark, path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system delete a folder that this run makes when Spark ends.

    A result may be read long after the query returned it, so its staged
    tables must live as long as the session, but no longer.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).deleteOnExit(p)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """``path`` as the cluster's file system knows it, and that file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when anything exists at ``path`` in the cluster's file system."""
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f"{path}/{st.getPath().getName()}" for st in fs.listStatus(root) if st.isDirectory()]


def table_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """(bytes, files, time of the last change) of a table; changes when the table is written again."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(p)
    return size.getLength(), size.getFileCount(), fs.getFileStatus(p).getModificationTime()


def write_completed(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write (with ``_SUCCESS``) exists at path."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")
