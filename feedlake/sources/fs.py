"""Small file-system actions through Hadoop's FileSystem API.

They run on the Spark driver against the same storage the executors use (local
disk, HDFS or an object store) and only inspect it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def count_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    """Number of data files under ``path`` (recursively)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(suffix) and not name.startswith((".", "_")):
            n += 1
    return n
