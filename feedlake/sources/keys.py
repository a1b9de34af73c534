"""Where each update lies in Silver: a table of keys that spares merges a scan of all Silver.

The table lists every key with the partitions that hold it or once held it, in buckets by key, so a
join with a batch shuffles the batch alone. It is only ever added to. A list of the Silver files
whose keys it holds lets it catch up with whatever else wrote to Silver, and with merges that failed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.contract import SILVER_PARTITIONS, SILVER_SCHEMA, UPDATE_KEY
from feedlake.sources import fs

#: Buckets of a new key table; more for larger tables, so that a task can hold the keys of one.
BUCKETS = 16


class SilverKeys:
    """The key table of the Silver table at ``silver_root``, kept in a folder beside it."""

    def __init__(
        self, spark: SparkSession, silver_root: str, keys: Sequence[str] = UPDATE_KEY,
        partition_by: Sequence[str] = SILVER_PARTITIONS, buckets: int = BUCKETS,
    ) -> None:
        self.spark, self.silver_root, self.keys, self.partition_by, self.buckets = spark, silver_root, list(keys), list(partition_by), buckets
        root = f"{silver_root.rstrip('/')}-keys/{'-'.join(keys)}-{buckets}"
        self._files = f"{root}/files"
        self.name = f"silver_keys_{hashlib.md5(root.encode()).hexdigest()}"
        columns = ", ".join(f"`{c}` {SILVER_SCHEMA[c].dataType.simpleString()}" for c in [*self.keys, *self.partition_by])
        clustered = ", ".join(f"`{k}`" for k in self.keys)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet CLUSTERED BY ({clustered}) INTO {buckets} BUCKETS LOCATION '{root}/keys'")

    def add(self, rows: DataFrame) -> None:
        """Note that Silver holds, or is about to hold, these rows."""
        entries = rows.select(*self.keys, *self.partition_by)
        entries.repartition(self.buckets, *self.keys).write.insertInto(self.name)

    def _new_files(self) -> DataFrame:
        """Silver's files whose keys may be missing here. Only their names are read."""
        stored = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        files = stored.load(self.silver_root).select("path")
        if not fs.exists(self.spark, self._files):
            return files
        return files.join(self.spark.read.schema("path string").parquet(self._files), "path", "left_anti")

    def settle(self) -> None:
        """Note that the keys of all files that Silver now has are in the table."""
        self._new_files().coalesce(1).write.mode("append").parquet(self._files)

    def catch_up(self) -> None:
        """Add the keys of Silver files that were written without this table."""
        if not fs.exists(self.spark, self.silver_root):
            return
        paths = [r.path for r in self._new_files().collect()]
        if paths:
            self.add(self.spark.read.schema(SILVER_SCHEMA).option("basePath", self.silver_root).parquet(*paths))
            self.settle()

    def partitions_of(self, batch_keys: DataFrame) -> DataFrame:
        """The partitions in which any of these keys may lie."""
        return self.spark.table(self.name).join(batch_keys, self.keys, "left_semi").select(*self.partition_by).distinct()
