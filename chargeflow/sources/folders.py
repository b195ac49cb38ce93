"""Folders as Hadoop sees them, on any storage that Spark can write to."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _context(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    hadoop_path = jvm.Path(path)
    return jvm.FileContext.getFileContext(hadoop_path.toUri(), spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    files, folder = _context(spark, path)
    return files.util().exists(folder)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no folder."""
    files, folder = _context(spark, path)
    return [status.getPath().getName() for status in files.util().listStatus(folder)] if files.util().exists(folder) else []


def rename_if_free(spark: SparkSession, source: str, target: str) -> bool:
    """Give the folder `source` the name `target`; False if that name is taken."""
    if exists(spark, target):
        return False
    no_options = spark.sparkContext._gateway.new_array(getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    try:
        _context(spark, source)[0].rename(*(_context(spark, path)[1] for path in (source, target)), no_options)
    except Py4JJavaError:
        if exists(spark, target):
            return False
        raise
    return True
