"""Reading the import's input tables.

Every table is a Parquet dataset named ``<name>.parquet`` under a base
directory. Callers select columns and filter after reading; Catalyst pushes
both into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """The files of a Parquet table as a stream, whether it is one file or a folder of them.

    A stream follows a folder; for a table of one file that is the folder
    around it, narrowed to the file's name.
    """
    reader = spark.readStream.schema(schema).options(**options)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A feed table, spread over the cores when it is too small to split."""
    from feedgate.operators.partitioning import spread_small_input

    return spread_small_input(read_table(spark, base_dir, name))
