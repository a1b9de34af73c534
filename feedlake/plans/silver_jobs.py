"""Jobs that carry an existing Silver table on: merges, rebuilds, compaction and SQL access.

Each job first loads the stored ``silver_prior`` table, which an earlier run left, into a
partitioned Silver table in a fresh work folder, and returns that table afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.contract import SILVER_COLUMNS
from feedlake.plans import curation, records
from feedlake.plans.sql_parts import (
    LATEST_ORDER_SQL,
    RECORD_COLS,
    SILVER_PRIOR,
    dated_latest_sql,
    latest_sql,
    normalized_sql,
    utc_date_sql,
)
from feedlake.sources import lake, tables


def load_silver(spark: SparkSession, root: str, files_per_partition: int = 1) -> str:
    """Load the stored Silver rows into a new partitioned table; returns its folder."""
    silver = curation.new_silver_root(spark)
    prior = tables.silver_prior(spark, root).select(*SILVER_COLUMNS)
    if files_per_partition > 1:
        prior = prior.repartition(files_per_partition)
        prior.write.option("compression", "zstd").partitionBy("league", "dt").parquet(silver)
    else:
        lake.write_table(prior, silver)
    return silver


def curate_hourly(spark: SparkSession, root: str, since: str = "hour-1", now: str = "2025-10-21T23:10:00Z") -> DataFrame:
    """Silver after one scheduled hourly run."""
    silver = load_silver(spark, root)
    return curation.curate_hourly(spark, tables.bronze_updates(spark, root), silver, since, now)


def curate_day_rebuild(spark: SparkSession, root: str, since: str = "day-1", now: str = "2025-10-22T01:10:00Z") -> DataFrame:
    """Silver after a day's partitions were curated anew."""
    silver = load_silver(spark, root)
    return curation.curate_day_rebuild(spark, tables.bronze_updates(spark, root), silver, since, now)


def merge_latest_into_silver(spark: SparkSession, root: str, days: tuple[str, ...] = ("2025-10-13", "2025-10-14")) -> DataFrame:
    """Silver after everything landed on two days was merged into it."""
    silver = load_silver(spark, root)
    return curation.merge_landed_days(spark, tables.bronze_updates(spark, root), silver, days)


def curate_day_by_hours(spark: SparkSession, root: str, day: str = "2025-10-21") -> DataFrame:
    """Silver after the 24 hourly runs of a day."""
    silver = load_silver(spark, root)
    return curation.curate_day_by_hours(spark, tables.bronze_updates(spark, root), silver, day)


def overwrite_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Silver after a day's curated rows replaced the partitions that they occupy."""
    silver = load_silver(spark, root)
    lake.overwrite_partitions(records.curate_frame(spark, root), silver)
    return lake.read_silver(spark, silver)


def compact_partitions(spark: SparkSession, root: str, max_tasks: int | None = None) -> DataFrame:
    """Silver after its small files were joined to large ones."""
    silver = load_silver(spark, root, files_per_partition=4)
    staging = curation.new_silver_root(spark, "compact-staging")
    return lake.compact_table(spark, silver, staging, max_tasks=max_tasks)


def register_silver_table(spark: SparkSession, root: str, name: str = "odds_silver") -> DataFrame:
    """A summary by partition, from a query on Silver as a SQL table."""
    from feedlake.plans.analyst import silver_partition_summary

    silver = load_silver(spark, root)
    lake.register_table(spark, name, silver)
    return silver_partition_summary(spark, name)


def _silver_union_latest(batch: str) -> str:
    rows = f"SELECT {RECORD_COLS} FROM ({SILVER_PRIOR}) p UNION ALL SELECT {RECORD_COLS} FROM ({batch}) b"
    return dated_latest_sql(rows)


CURATE_HOURLY_SQL = _silver_union_latest(
    f"""SELECT * FROM ({latest_sql(normalized_sql("(SELECT * FROM bronze_updates WHERE dt = '2025-10-21' AND hour = '22')"))}) w
    WHERE event_ts >= TIMESTAMP '2025-10-21 22:00:00' AND event_ts < TIMESTAMP '2025-10-21 23:00:00'"""
)

_DAY_BATCH = f"""SELECT *, {utc_date_sql('event_ts')} AS dt FROM ({latest_sql(normalized_sql("(SELECT * FROM bronze_updates WHERE dt = '2025-10-21')"))}) w
    WHERE event_ts >= TIMESTAMP '2025-10-21 00:00:00' AND event_ts < TIMESTAMP '2025-10-22 00:00:00'"""

CURATE_DAY_REBUILD_SQL = f"""WITH b AS ({_DAY_BATCH})
SELECT * FROM ({SILVER_PRIOR}) p WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.league = p.league AND b.dt = p.dt)
UNION ALL SELECT * FROM b"""

MERGE_LATEST_INTO_SILVER_SQL = _silver_union_latest(
    latest_sql(normalized_sql("(SELECT * FROM bronze_updates WHERE dt IN ('2025-10-13', '2025-10-14'))"))
)

_HOURLY_BATCHES = f"""SELECT {RECORD_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY hour, event_uid ORDER BY {LATEST_ORDER_SQL}) AS rn
  FROM ({normalized_sql("(SELECT * FROM bronze_updates WHERE dt = '2025-10-21')", "hour")}) n
) w WHERE rn = 1 AND strftime(event_ts, '%Y-%m-%d %H') = '2025-10-21 ' || hour"""

CURATE_DAY_BY_HOURS_SQL = _silver_union_latest(_HOURLY_BATCHES)

OVERWRITE_PARTITIONS_SQL = f"""WITH b AS ({records.CURATE_FRAME_SQL})
SELECT * FROM ({SILVER_PRIOR}) p WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.league = p.league AND b.dt = p.dt)
UNION ALL SELECT * FROM b"""

COMPACT_PARTITIONS_SQL = SILVER_PRIOR

REGISTER_SILVER_TABLE_SQL = """SELECT league, dt, count(*) AS rows, count(DISTINCT game_id) AS games,
  make_timestamp(epoch_us(min(event_ts))) AS first_event, make_timestamp(epoch_us(max(event_ts))) AS last_event
FROM silver_prior GROUP BY league, dt"""


def stream_merge_latest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Silver after the stream of internal updates was merged into it."""
    from feedlake.session import run_dir
    from feedlake.streaming.pipelines import merge_into_silver
    from feedlake.streaming.sources import table_stream

    silver = load_silver(spark, root)
    work = run_dir(spark, "stream-merge")
    merge_into_silver(spark, table_stream(spark, root, "odds_messages", max_files_per_trigger), silver, f"{work}/checkpoint")
    return lake.read_silver(spark, silver)


def _stream_merge_sql() -> str:
    from feedlake.streaming.jobs import GOOD_UPDATES_SQL

    return _silver_union_latest(f"SELECT {RECORD_COLS} FROM ({GOOD_UPDATES_SQL}) g")


STREAM_MERGE_LATEST_SQL = _stream_merge_sql()
