"""List paths on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_glob_listing(spark: SparkSession, pattern: str) -> str:
    """Return the paths matching a glob as a single string, avoiding several Py4J calls per path."""
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
