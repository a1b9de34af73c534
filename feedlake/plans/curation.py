"""Curation of landed updates into Silver, the typed and deduplicated table.

* ``merge_latest`` folds a batch into Silver so each event uid keeps only its
  latest revision (an upsert on plain Parquet), accepting late rows;
* ``curate_hourly`` is the scheduled run: scan a window's landing partitions,
  normalize, keep latest, clamp, and merge;
* ``curate_day_rebuild`` replaces whole league-day partitions with freshly
  curated rows;
* ``backfill_silver`` rebuilds all of Silver from both landing schemas.

Silver is Parquet partitioned by league and event date.  Only partitions that
a batch touches are rewritten; the rewrite is staged under the shared work
folder and swapped in with dynamic partition overwrite, so a failure leaves
Silver readable.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.contract import LATEST_ORDER, SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_SCHEMA, UPDATE_KEY
from feedlake.functions.time import ts_literal
from feedlake.operators import latest as lt
from feedlake.operators import normalize as nz
from feedlake.plans.records import LEGACY_SQL
from feedlake.plans.sql_parts import NORMALIZED, dated_latest_sql
from feedlake.session import ensure_checkpoint_dir, run_dir
from feedlake.sources import lake, tables
from feedlake.sources.keys import SilverKeys
from feedlake.sources.windows import days_overlapping, resolve_window, to_utc


def with_dt(df: DataFrame) -> DataFrame:
    return nz.add_time_partitions(df).select(*SILVER_COLUMNS)


def merge_latest(
    spark: SparkSession,
    batch: DataFrame,
    silver_root: str,
    keys: Sequence[str] = UPDATE_KEY,
    order_by: Sequence[str] = LATEST_ORDER,
    partition_by: Sequence[str] = SILVER_PARTITIONS,
) -> DataFrame:
    """Upsert ``batch`` (typed records) into Silver and return Silver afterwards.

    1. Keep the batch's latest revision per key and date it.
    2. Find the partitions to rewrite: those of the batch rows, plus those of
       Silver rows whose keys occur in the batch. Silver's key table tells in which
       partitions they may lie, and only there is Silver's key column read.
    3. Re-select the latest revision per key over those partitions' rows and
       the batch, materialize it, and overwrite exactly those partitions.
    4. Overwrite the partitions the merge left without rows (a key moved away
       from them) with an empty result, so they hold no stale rows.

    Merging the same batch again changes nothing, and merging a batch in parts
    equals merging it at once.  The rewrite reads only the touched partitions:
    their list is small (one entry per partition folder) and becomes a static
    partition filter, so the scan lists and opens nothing else.
    """
    ensure_checkpoint_dir(spark)
    # The batch is read three times; keep it rather than recompute it.  It
    # derives only from inputs this merge never writes, so a lost block is
    # simply recomputed.
    staged_batch = with_dt(lt.keep_latest(batch.select(*SILVER_COLUMNS[:-1]), keys, order_by)).persist()
    try:
        return _merge_staged(spark, staged_batch, silver_root, keys, order_by, partition_by)
    finally:
        staged_batch.unpersist()


def _merge_staged(spark, staged_batch, silver_root, keys, order_by, partition_by) -> DataFrame:
    silver = lake.read_silver(spark, silver_root)
    known = SilverKeys(spark, silver_root, keys, partition_by)
    known.catch_up()

    batch_keys = staged_batch.select(*keys).distinct()
    near = [tuple(r) for r in known.partitions_of(batch_keys).collect()]
    lookup = silver.where(partition_predicate(partition_by, near)).select(*keys, *partition_by)
    touched = (
        lookup
        .join(batch_keys, list(keys), "left_semi")
        .select(*partition_by)
        .union(staged_batch.select(*partition_by))
        .distinct()
    )
    # One row per partition folder: bounded by the table's partition count.
    touched_parts = [tuple(r) for r in touched.collect()]
    if not touched_parts:
        return silver

    current = silver.where(partition_predicate(partition_by, touched_parts))
    merged = lt.keep_latest(current.unionByName(staged_batch), keys, order_by)
    known.add(staged_batch)
    replace_partitions(spark, silver_root, merged, touched_parts, partition_by)
    known.settle()
    return lake.read_silver(spark, silver_root)


def replace_partitions(
    spark: SparkSession, silver_root: str, rows: DataFrame, parts: Sequence[tuple], partition_by: Sequence[str] = SILVER_PARTITIONS
) -> None:
    """Let ``rows`` take the place of everything in the listed partitions of Silver; those left without rows are emptied.

    ``rows`` may be computed from these very partitions: they are reliably checkpointed
    first, so that they are never computed again from what the overwrite leaves.
    """
    ensure_checkpoint_dir(spark)
    folders = lake.partition_folders(spark, silver_root, SILVER_SCHEMA, partition_by, partition_predicate(partition_by, parts))
    rows = rows.select(*SILVER_COLUMNS).checkpoint()
    lake.overwrite_partitions(rows, silver_root, partition_by)
    kept = {tuple(r) for r in rows.select(*partition_by).distinct().collect()}
    emptied = [folder for part, folder in folders.items() if part not in kept]
    lake.clear_folders(spark, emptied, rows.drop(*partition_by).schema)


_SEP = "\u0001"
_NULL = "\u0000"


def _partition_key(cols):
    return F.concat_ws(_SEP, *[F.coalesce(F.col(c), F.lit(_NULL)) for c in cols])


def partition_predicate(partition_by: Sequence[str], parts: Sequence[tuple]):
    """Static filter selecting exactly the listed partition value tuples.

    It refers to partition columns only, so Spark evaluates it against folder
    names and lists and opens nothing else.  The tuples become one set lookup,
    which stays cheap to plan for thousands of partitions.
    """
    if not parts:
        return F.lit(False)
    keys = [_SEP.join(_NULL if v is None else str(v) for v in p) for p in parts]
    cond = _partition_key(partition_by).isin(*keys)
    last = sorted({p[-1] for p in parts if p[-1] is not None})
    if last and all(p[-1] is not None for p in parts):
        cond = F.col(partition_by[-1]).isin(*last) & cond
    return cond


def merge_landed_days(spark: SparkSession, bronze: DataFrame, silver_root: str, days: Sequence[str]) -> DataFrame:
    """Merge every row landed on the given days into Silver, with no window clamp (late rows count)."""
    batch = nz.normalize(bronze.where(F.col("dt").isin(list(days))))
    return merge_latest(spark, batch, silver_root)


def curate_window(bronze: DataFrame, start, end) -> DataFrame:
    """Normalize scanned rows, keep the latest per uid, clamp to ``[start, end)``, add dt."""
    winners = lt.keep_latest_by_uid(nz.normalize(bronze))
    return with_dt(nz.clamp_window(winners, ts_literal(start), ts_literal(end)))


def curate_hourly(spark: SparkSession, bronze: DataFrame, silver_root: str, since: str = "hour-1", now=None) -> DataFrame:
    """One scheduled run: scan the window's landing partitions, curate, and merge into Silver.

    An empty window succeeds and leaves Silver unchanged; a rerun with the same
    arguments changes nothing; consecutive runs keep every hour.
    """
    start, end = resolve_window(since, now)
    if start >= end:
        return lake.read_silver(spark, silver_root)
    batch = curate_window(lake.scan_window(bronze, since, now), start, end)
    return merge_latest(spark, batch, silver_root)


def curate_day_by_hours(spark: SparkSession, bronze: DataFrame, silver_root: str, day: str) -> DataFrame:
    """Run ``curate_hourly`` for each hour of ``day`` in turn, as the schedule would."""
    midnight = to_utc(f"{day}T00:00:00Z")
    silver = lake.read_silver(spark, silver_root)
    for h in range(24):
        now = midnight + timedelta(hours=h + 1, minutes=10)
        silver = curate_hourly(spark, bronze, silver_root, "hour-1", now)
    return silver


def curate_day_rebuild(spark: SparkSession, bronze: DataFrame, silver_root: str, since: str = "day-1", now=None) -> DataFrame:
    """Whole-day curation replacing the (league, dt) partitions present in the batch.

    The batch is every row landed on the window's days, curated and clamped to
    the window.  Other partitions stay untouched; an empty batch writes nothing.
    """
    start, end = resolve_window(since, now)
    days = days_overlapping(start, end)
    if not days:
        return lake.read_silver(spark, silver_root)
    landed = bronze.where(F.col("dt").isin(days))
    lake.overwrite_partitions(curate_window(landed, start, end), silver_root)
    return lake.read_silver(spark, silver_root)


def backfill_silver(spark: SparkSession, bronze: DataFrame, legacy: DataFrame, silver_root: str) -> DataFrame:
    """Rebuild all of Silver from both landing schemas, latest revision per uid, no clamp."""
    rows = with_dt(lt.keep_latest_by_uid(nz.conform_versions(bronze, legacy)))
    lake.write_table(rows, silver_root)
    return lake.read_silver(spark, silver_root)


def new_silver_root(spark: SparkSession, name: str = "silver") -> str:
    """A fresh Silver location under the shared work folder."""
    return f"{run_dir(spark, name)}/silver"


# Jobs over the stored tables ------------------------------------------------


SCAN_DEFAULT_NOW = "2025-10-21T14:10:00Z"


def scan_window_job(spark: SparkSession, root: str, since: str = "hour-1", now: str = SCAN_DEFAULT_NOW) -> DataFrame:
    """Landed rows of all leagues whose landing hour overlaps the window (default: hour 13)."""
    return lake.scan_window(tables.bronze_updates(spark, root), since, now)


SCAN_WINDOW_SQL = """SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at) FROM bronze_updates
WHERE dt = '2025-10-21' AND hour = '13'"""


def backfill_silver_full(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild a whole Silver table, in a fresh work folder, from both landing schemas."""
    return backfill_silver(spark, tables.bronze_updates(spark, root), tables.bronze_legacy(spark, root), new_silver_root(spark))


BACKFILL_SILVER_FULL_SQL = dated_latest_sql(f"{NORMALIZED} UNION ALL {LEGACY_SQL}")
