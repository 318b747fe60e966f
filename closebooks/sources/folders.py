"""Look into folders of any storage that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Hadoop's file system of a location, and the path in it."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()), found


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether Spark has finished writing a table to this folder."""
    files, folder = hadoop_path(spark, f"{path}/_SUCCESS")
    return files.exists(folder)


def child_folders(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Name of every folder in ``path``, and whether it holds a complete table."""
    files, folder = hadoop_path(spark, path)
    if not files.exists(folder):
        return []
    names = [s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory()]
    return [(name, is_complete(spark, f"{path}/{name}")) for name in names]
