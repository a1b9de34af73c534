"""Analyst SQL over the registered Silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def silver_partition_summary(spark: SparkSession, table: str = "odds_silver") -> DataFrame:
    """Per (league, dt): rows, distinct games, and the first and last event time."""
    return spark.sql(
        f"""SELECT league, dt, count(*) AS rows, count(DISTINCT game_id) AS games,
                   min(event_ts) AS first_event, max(event_ts) AS last_event
            FROM {table} GROUP BY league, dt"""
    )
