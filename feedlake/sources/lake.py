"""The lake: partitioned Parquet tables for landed (Bronze) and curated (Silver) data.

Bronze is laid out ``league=/dt=/hour=`` by landing time; Silver ``league=/dt=``
by event date.  Reads declare the schema so that partition values stay text,
and window predicates on the partition columns prune folders at planning time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.contract import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_SCHEMA
from feedlake.functions.time import partition_hour_start, ts_literal
from feedlake.sources import fs
from feedlake.sources.windows import days_overlapping, resolve_window

COMPRESSION = "zstd"
#: Size that compaction aims at for a file.
FILE_BYTES = 256 << 20


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    """Read a partitioned Parquet table with a declared schema; empty if it does not exist."""
    if not fs.exists(spark, root):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).option("basePath", root).parquet(root).select(*columns)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver as a DataFrame with the record columns and ``dt``, in order."""
    return read_partitioned(spark, root, SILVER_SCHEMA, SILVER_COLUMNS)


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze landed under ``league=/dt=/hour=`` with partition values kept as text."""
    return read_partitioned(spark, root, BRONZE_SCHEMA, [f.name for f in BRONZE_SCHEMA.fields])


def landing_hours_overlap(start: datetime, end: datetime, dt: str = "dt", hour: str = "hour"):
    """Predicate: the landing hour ``[dt hour, +1h)`` overlaps ``[start, end)``.

    The ``dt`` range test is a plain comparison on the partition column, so it
    prunes partitions (or row groups) before any file is opened.
    """
    days = days_overlapping(start, end)
    if not days:
        return F.lit(False)
    hour_start = partition_hour_start(dt, hour)
    return (
        (F.col(dt) >= F.lit(days[0]))
        & (F.col(dt) <= F.lit(days[-1]))
        & (hour_start < ts_literal(end))
        & (hour_start > ts_literal(start) - F.expr("INTERVAL 1 HOUR"))
    )


def scan_window(bronze: DataFrame, since: str, now) -> DataFrame:
    """Landed rows of every league whose landing hour overlaps the window ``since``/``now``.

    An empty window is a successful, empty scan.
    """
    start, end = resolve_window(since, now)
    if start >= end:
        return bronze.where(F.lit(False))
    return bronze.where(landing_hours_overlap(start, end))


def _writer(df: DataFrame, partition_by: Sequence[str], max_records_per_file: int | None):
    w = df.write.option("compression", COMPRESSION)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    return w.partitionBy(*partition_by)


def overwrite_partitions(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = SILVER_PARTITIONS,
    max_records_per_file: int | None = None,
) -> None:
    """Write zstd Parquet, replacing only the partitions present in ``df``.

    Dynamic partition overwrite stages the files and swaps the touched
    partitions at commit; every other partition is left as it was, and an empty
    ``df`` writes nothing.  Rows are clustered by partition value with the
    ``rebalance`` hint, so adaptive execution splits an oversized partition
    over several tasks (and files) instead of one.
    """
    write_partitions(df.hint("rebalance", *partition_by), root, partition_by, max_records_per_file)


def write_partitions(
    df: DataFrame, root: str, partition_by: Sequence[str], max_records_per_file: int | None = None, replace: bool = True
) -> None:
    """As ``overwrite_partitions``, with the rows left in the tasks that hold them.

    Without ``replace`` the rows are added, which is faster where many partitions are new.
    """
    writer = _writer(df, partition_by, max_records_per_file)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(root)


def write_table(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = SILVER_PARTITIONS,
    max_records_per_file: int | None = None,
) -> None:
    """Replace the whole table at ``root`` with ``df`` (a full rebuild), clustered as ``overwrite_partitions``."""
    clustered = df.hint("rebalance", *partition_by)
    _writer(clustered, partition_by, max_records_per_file).mode("overwrite").parquet(root)


def partition_folders(spark: SparkSession, root: str, schema: T.StructType, partition_by: Sequence[str], wanted: Column) -> dict[tuple, str]:
    """The folder of every stored partition that ``wanted`` selects, read from the table's own file names."""
    if not fs.exists(spark, root):
        return {}
    rows = spark.read.schema(schema).option("basePath", root).parquet(root).where(wanted)
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    found = rows.select(*partition_by, folder).distinct().collect()
    jvm = spark._jvm
    return {tuple(r)[:-1]: jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r["folder"])).toString() for r in found}


def clear_folders(spark: SparkSession, folders: Sequence[str], schema: T.StructType) -> None:
    """Replace the content of partition folders with no rows, through the Parquet writer.

    Used when a merge moved every row out of a partition.  The folder stays, with a file
    that has no rows, so readers of the table no longer see the partition's values.
    """
    empty = spark.createDataFrame([], schema)
    for folder in folders:
        empty.write.mode("overwrite").parquet(folder)


def compact(df: DataFrame, partition_by: Sequence[str] = SILVER_PARTITIONS, max_tasks: int | None = None) -> DataFrame:
    """Cluster rows by partition value so each partition is written by one task.

    Every row of one partition value hashes to the same task, so each partition
    gets one file (more only if the writer caps records per file).  ``max_tasks``
    (0 or None: no cap) bounds the number of writing tasks.
    """
    cols = [F.col(c) for c in partition_by]
    if max_tasks:
        return df.repartition(int(max_tasks), *cols)
    return df.repartition(*cols)


def scattered_folders(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """The partition folders with more files than their bytes need, from names and sizes alone."""
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    folder = F.regexp_replace("path", "/[^/]*$", "").alias("folder")
    folders = stored.groupBy(folder).agg(F.count(F.lit(1)).alias("files"), F.ceil(F.sum("length") / file_bytes).alias("needed"))
    return [r.folder for r in folders.where("files > needed").collect()]


def compact_table(
    spark: SparkSession,
    root: str,
    staging_root: str,
    schema: T.StructType = SILVER_SCHEMA,
    partition_by: Sequence[str] = SILVER_PARTITIONS,
    max_tasks: int | None = None,
    max_records_per_file: int | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Rewrite a partitioned table with few, large files and exactly the same rows.

    Only partitions with more files than their bytes need are read and rewritten; a table that
    is compact stays untouched. The compacted copy is written to ``staging_root`` (a new folder)
    first, then swapped in partition by partition with dynamic overwrite, so a failure mid-way
    leaves every partition readable.
    """
    columns = [f.name for f in schema.fields]
    folders = scattered_folders(spark, root, file_bytes) if fs.exists(spark, root) else []
    if folders:
        scattered = spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*columns)
        _writer(compact(scattered, partition_by, max_tasks), partition_by, max_records_per_file).parquet(staging_root)
        staged = read_partitioned(spark, staging_root, schema, columns)
        write_partitions(compact(staged, partition_by, max_tasks), root, partition_by, max_records_per_file)
    return read_partitioned(spark, root, schema, columns)


def register_table(
    spark: SparkSession,
    name: str,
    root: str,
    schema: T.StructType = SILVER_SCHEMA,
    partition_by: Sequence[str] = SILVER_PARTITIONS,
) -> None:
    """Make a partitioned Parquet folder queryable in place as the SQL table ``name``.

    The schema is declared, not detected.  Call ``refresh_table`` after writes
    that add partitions, so that they become visible.  An earlier table of that name is
    replaced if it, too, only names a folder.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    if spark.catalog.tableExists(name) and not spark.catalog.getTable(name).tableType == "EXTERNAL":
        raise ValueError(f"{name} is a table that owns its files; replacing it would delete them")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{root}'")
    refresh_table(spark, name)


def refresh_table(spark: SparkSession, name: str) -> None:
    """Pick up partitions written since the table was registered."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
