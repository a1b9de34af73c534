"""Changes to Silver that others can follow: a feed of what a merge changed, and the withdrawal of faulty prices.

Both jobs write what they are about to do before they touch Silver. A run that failed can
therefore be repeated: it finishes what was written down instead of judging a half-changed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.contract import RECORD_COLUMNS, SILVER_COLUMNS, SILVER_PARTITIONS
from feedlake.operators import latest as lt
from feedlake.operators import normalize as nz
from feedlake.plans import curation, silver_jobs
from feedlake.plans.sql_parts import NORMALIZED, RECORD_COLS, SILVER_PRIOR, latest_sql, utc_date_sql
from feedlake.session import run_dir
from feedlake.sources import fs, lake, tables
from feedlake.sources.keys import SilverKeys

#: The days whose landed updates are merged by default.
MERGED_DAYS = ("2025-10-13", "2025-10-14")
FAULTY_VERSION = "v3.2.0"


def changes(current: DataFrame, batch: DataFrame) -> DataFrame:
    """What merging ``batch`` changes in the rows ``current``, one row for each new or changed event_uid.

    Columns: change, old_league and old_dt (the partition that holds the row so far), changed
    (the names of the columns that differ), and the record with its dt as they are afterwards.
    Two nulls are equal, and so are two NaN.
    """
    records = current.select(*RECORD_COLUMNS).unionByName(batch.select(*RECORD_COLUMNS))
    after = curation.with_dt(lt.keep_latest_by_uid(records))
    before = lt.keep_latest_by_uid(current).select("event_uid", F.struct(*SILVER_COLUMNS).alias("old"))
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), c) for c in sorted(set(RECORD_COLUMNS) - {"event_uid"})]))
    known = F.col("old").isNotNull()
    joined = after.join(before, "event_uid", "left").withColumn("changed", F.when(known, differs))
    return joined.where(~known | (F.size("changed") > 0)).select(
        F.when(known, "update").otherwise("insert").alias("change"), F.col("old.league").alias("old_league"), F.col("old.dt").alias("old_dt"),
        "changed", *SILVER_COLUMNS,
    )


def merge_with_feed(spark: SparkSession, batch: DataFrame, silver_root: str, feed_root: str) -> DataFrame:
    """Merge typed records into Silver and write every change to a table of its own; returns that feed.

    ``feed_root`` names the run. The feed is complete before Silver is touched, and its rows
    are what is merged. A repeated run with the same ``feed_root`` keeps a complete feed, so it
    still tells all changes; a later run that merges the same batch has an empty one.
    """
    if not fs.exists(spark, f"{feed_root}/_SUCCESS"):
        known = SilverKeys(spark, silver_root)
        known.catch_up()
        uids = batch.select("event_uid").distinct()
        parts = [tuple(r) for r in known.partitions_of(uids).collect()]
        near = lake.read_silver(spark, silver_root).where(curation.partition_predicate(SILVER_PARTITIONS, parts))
        changes(near.join(uids, "event_uid", "left_semi"), batch).write.mode("overwrite").parquet(feed_root)
    feed = spark.read.parquet(feed_root)
    curation.merge_latest(spark, feed.select(*SILVER_COLUMNS), silver_root)
    return feed


def withdraw_version(spark: SparkSession, bronze: DataFrame, silver_root: str, report_root: str, version: str) -> DataFrame:
    """Take the prices of a model version out of Silver, restoring each update's latest revision by another version.

    ``report_root`` is a new folder for the report that is returned: one row for each withdrawn
    row, with the row itself (``old``) and its replacement (``new``, null if none was landed).
    Restored rows are stored first and withdrawn ones removed after that, so a run that fails
    in between loses no update, and the next run completes it. Partitions without either stay untouched.
    """
    faulty = F.col("model_version").eqNullSafe(F.lit(version))
    withdrawn = lake.read_silver(spark, silver_root).where(faulty)
    others = nz.normalize(bronze).where(~faulty).join(withdrawn.select("event_uid"), "event_uid", "left_semi")
    restored = curation.with_dt(lt.keep_latest_by_uid(others)).select("event_uid", F.struct(*SILVER_COLUMNS).alias("new"))
    withdrawn.select("event_uid", F.struct(*SILVER_COLUMNS).alias("old")).join(restored, "event_uid", "left").write.parquet(report_root)
    report = spark.read.parquet(report_root)

    place = F.struct("event_uid", *SILVER_PARTITIONS)  # in structs, nulls equal each other
    new = report.where(F.col("new").isNotNull()).select("new.*").dropDuplicates(["event_uid"])
    if parts := [tuple(r) for r in new.select(*SILVER_PARTITIONS).distinct().collect()]:
        stored = lake.read_silver(spark, silver_root).where(curation.partition_predicate(SILVER_PARTITIONS, parts)).withColumn("place", place)
        others = stored.join(new.select(place.alias("place")), "place", "left_anti").drop("place")
        curation.replace_partitions(spark, silver_root, others.unionByName(new), parts)
    silver = lake.read_silver(spark, silver_root)
    if parts := [tuple(r) for r in silver.where(faulty).select(*SILVER_PARTITIONS).distinct().collect()]:
        curation.replace_partitions(spark, silver_root, silver.where(curation.partition_predicate(SILVER_PARTITIONS, parts) & ~faulty), parts)
    return report


def silver_change_feed(spark: SparkSession, root: str, days: tuple[str, ...] = MERGED_DAYS) -> DataFrame:
    """What merging everything landed on two days changes in Silver."""
    landed = tables.bronze_updates(spark, root).where(F.col("dt").isin(*days))
    return merge_with_feed(spark, nz.normalize(landed), silver_jobs.load_silver(spark, root), f"{run_dir(spark, 'change-feed')}/feed")


def withdraw_model_version(spark: SparkSession, root: str, version: str = FAULTY_VERSION) -> DataFrame:
    """Withdraw a model version's prices from Silver; one row for each of them, with what took its place."""
    silver = silver_jobs.load_silver(spark, root)
    report = withdraw_version(spark, tables.bronze_updates(spark, root), silver, f"{run_dir(spark, 'withdrawal')}/report", version)
    return report.select(
        "event_uid", F.when(F.col("new").isNull(), "removed").otherwise("replaced").alias("action"), F.col("old.event_ts").alias("old_event_ts"),
        F.col("old.odds").alias("old_odds"), "new.event_ts", "new.odds", "new.model_version", "new.dt",
    )


_CHANGED = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(RECORD_COLUMNS))

SILVER_CHANGE_FEED_SQL = f"""WITH b AS ({SILVER_PRIOR}), a AS ({silver_jobs.MERGE_LATEST_INTO_SILVER_SQL}),
c AS (SELECT CASE WHEN b.event_uid IS NULL THEN 'insert' ELSE 'update' END AS change, b.league AS old_league, b.dt AS old_dt,
    CASE WHEN b.event_uid IS NOT NULL THEN list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed, a.*
  FROM a LEFT JOIN b ON b.event_uid = a.event_uid)
SELECT * FROM c WHERE change = 'insert' OR len(changed) > 0"""

WITHDRAW_MODEL_VERSION_SQL = f"""WITH g AS (SELECT * FROM ({SILVER_PRIOR}) p WHERE model_version = '{FAULTY_VERSION}'),
n AS ({latest_sql(f"SELECT {RECORD_COLS} FROM ({NORMALIZED}) r WHERE model_version IS DISTINCT FROM '{FAULTY_VERSION}'")})
SELECT g.event_uid, CASE WHEN n.event_uid IS NULL THEN 'removed' ELSE 'replaced' END AS action, g.event_ts AS old_event_ts, g.odds AS old_odds,
  n.event_ts, n.odds, n.model_version, {utc_date_sql('n.event_ts')} AS dt FROM g LEFT JOIN n ON n.event_uid = g.event_uid"""
