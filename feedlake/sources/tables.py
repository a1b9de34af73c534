"""Readers for the feed's stored tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Readers return lazy DataFrames; column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.contract import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name.

    The feed's tables have declared schemas, so reading them starts no
    schema-inference job.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def bronze_updates(spark: SparkSession, root: str) -> DataFrame:
    """Raw landed odds updates (current schema)."""
    return read_table(spark, root, "bronze_updates")


def bronze_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Raw landed odds updates under the older schema version."""
    return read_table(spark, root, "bronze_legacy")


def silver_prior(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_prior")


def odds_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "odds_messages")


def vendor_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vendor_messages")


def offset_commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offset_commits")


def games(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "games")


def teams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "teams")


def players(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "players")


def settlements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "settlements")
