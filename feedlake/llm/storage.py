"""Sizing of shuffles and reading of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Stored bytes whose rows one task gathers.
TASK_BYTES = 16 << 20


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def task_count(df: DataFrame, task_bytes: int = TASK_BYTES) -> int:
    """Tasks to spread the rows of `df` over, from Spark's estimate of its size.

    At least the session's number of shuffle partitions; it grows with the input,
    so that what a task holds stays the same.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(-(-size // task_bytes), 1_000_000))
