"""Reference data (games, teams, rosters) read from a relational database over JDBC.

Large tables are read in parallel slices of a numeric column; small ones in
one query.  The JDBC driver jar must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_reference(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Load one reference table; with ``partition_column`` the read is split into ``num_partitions`` ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
