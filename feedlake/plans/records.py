"""Record-level jobs over the landed feed: typing, cleaning and latest selection.

Each job takes ``(spark, root)``, where ``root`` holds the feed's tables, and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over the tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.contract import RECORD_SCHEMA
from feedlake.functions.time import ts_literal
from feedlake.operators import latest as lt
from feedlake.operators import normalize as nz
from feedlake.plans.sql_parts import (
    CAST_SELECT,
    CURATED,
    NORMALIZED,
    latest_sql,
    ts_sql,
    utc_date_sql,
)
from feedlake.sources import tables

DEFAULT_START = "2025-10-10T00:00:00Z"
DEFAULT_END = "2025-10-11T00:00:00Z"


def normalized_updates(spark: SparkSession, root: str) -> DataFrame:
    """Typed, complete records of every landed update (repeats kept)."""
    return nz.normalize(tables.bronze_updates(spark, root))


def curated_updates(spark: SparkSession, root: str) -> DataFrame:
    """The latest revision of every landed update: the curated record set."""
    return lt.keep_latest_by_uid(normalized_updates(spark, root))


def normalize_updates(spark: SparkSession, root: str) -> DataFrame:
    """Raw landed updates as typed 13-column records, dropping rows without uid, time or odds."""
    return normalized_updates(spark, root)


NORMALIZE_UPDATES_SQL = NORMALIZED


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows projected onto the record columns and types; bad values become null."""
    return nz.cast_columns(tables.bronze_updates(spark, root))


CAST_COLUMNS_SQL = f"{CAST_SELECT} FROM bronze_updates"


def coerce_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """The event and ingest time texts beside their parsed UTC timestamps."""
    raw = tables.bronze_updates(spark, root)
    parsed = nz.coerce_timestamps(
        raw.select("event_uid", F.col("event_ts").alias("event_ts_raw"), F.col("ingest_ts").alias("ingest_ts_raw"),
                   "event_ts", "ingest_ts")
    )
    return parsed


COERCE_TIMESTAMPS_SQL = f"""SELECT event_uid, event_ts AS event_ts_raw, ingest_ts AS ingest_ts_raw,
  {ts_sql('event_ts')} AS event_ts, {ts_sql('ingest_ts')} AS ingest_ts FROM bronze_updates"""


def fill_missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Older-schema rows with the record columns they lack added as typed nulls."""
    return nz.fill_missing(tables.bronze_legacy(spark, root), RECORD_SCHEMA)


FILL_MISSING_COLUMNS_SQL = """SELECT *, CAST(NULL AS VARCHAR) AS team_id, CAST(NULL AS VARCHAR) AS model_version
FROM bronze_legacy"""


def clean_labels(spark: SparkSession, root: str, trim: tuple[str, ...] = ()) -> DataFrame:
    """League and market lower-cased; ids trimmed only when listed in ``trim``."""
    raw = tables.bronze_updates(spark, root).select("event_uid", "league", "market", "game_id", "team_id", "player_id")
    return nz.clean_labels(raw, trim=trim)


CLEAN_LABELS_SQL = """SELECT event_uid, lower(league) AS league, lower(market) AS market, game_id, team_id, player_id
FROM bronze_updates"""


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows that have an event uid, an event time and an odds value."""
    return nz.drop_incomplete(nz.cast_columns(tables.bronze_updates(spark, root)))


DROP_INCOMPLETE_SQL = f"""SELECT * FROM ({CAST_SELECT} FROM bronze_updates) c
WHERE event_uid IS NOT NULL AND event_ts IS NOT NULL AND odds IS NOT NULL"""


def clamp_window(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Normalized updates whose event time lies in ``[start, end)``."""
    return nz.clamp_window(normalized_updates(spark, root), ts_literal(start), ts_literal(end))


CLAMP_WINDOW_SQL = f"""SELECT * FROM ({NORMALIZED}) n
WHERE event_ts >= TIMESTAMP '2025-10-10 00:00:00' AND event_ts < TIMESTAMP '2025-10-11 00:00:00'"""


def add_time_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Normalized updates with their UTC event date and hour."""
    return nz.add_time_partitions(normalized_updates(spark, root), hour=True)


ADD_TIME_PARTITIONS_SQL = f"""SELECT *, {utc_date_sql('event_ts')} AS dt, strftime(event_ts, '%H') AS hour
FROM ({NORMALIZED}) n"""


def first_non_null(spark: SparkSession, root: str) -> DataFrame:
    """The lineage topic, or else the internal topic derived from the league."""
    raw = tables.bronze_updates(spark, root).select("event_uid", "source_topic", "league")
    derived = F.concat(F.lit("odds.updates.internal."), F.lower("league"))
    return nz.first_non_null(raw, "topic_resolved", "source_topic", derived).drop("league")


FIRST_NON_NULL_SQL = """SELECT event_uid, source_topic,
  coalesce(source_topic, 'odds.updates.internal.' || lower(league)) AS topic_resolved FROM bronze_updates"""


def conform_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current- and older-schema landings read as one record set under the current schema."""
    return nz.conform_versions(tables.bronze_updates(spark, root), tables.bronze_legacy(spark, root))


LEGACY_SQL = """SELECT event_uid, make_timestamp(event_ts * 1000) AS event_ts, make_timestamp(ingest_ts * 1000) AS ingest_ts,
  lower(league) AS league, game_id, CAST(NULL AS VARCHAR) AS team_id, player_id, lower(market) AS market, odds,
  CAST(NULL AS VARCHAR) AS model_version, source_topic, source_partition, source_offset
FROM bronze_legacy WHERE event_uid IS NOT NULL AND event_ts IS NOT NULL AND odds IS NOT NULL"""

CONFORM_VERSIONS_SQL = f"{NORMALIZED}\nUNION ALL\n{LEGACY_SQL}"


def keep_latest_by_uid(spark: SparkSession, root: str) -> DataFrame:
    """One row per event uid: its latest revision."""
    return curated_updates(spark, root)


KEEP_LATEST_BY_UID_SQL = CURATED


def keep_latest_by_business_key(spark: SparkSession, root: str) -> DataFrame:
    """One row per game, player, market and model version: the latest price."""
    return lt.keep_latest_by_business_key(normalized_updates(spark, root))


KEEP_LATEST_BY_BUSINESS_KEY_SQL = latest_sql(NORMALIZED, "game_id, player_id, market, model_version")


def curate_updates(df: DataFrame, start, end) -> DataFrame:
    """Raw rows to the final version of every update taking effect in ``[start, end)``.

    Normalize, keep the latest over all input, then clamp and date.  The clamp
    stays after the dedupe: a key whose latest revision lies outside the window
    is absent even when an older revision lies inside.
    """
    winners = lt.keep_latest_by_uid(nz.normalize(df))
    return nz.add_time_partitions(nz.clamp_window(winners, ts_literal(start), ts_literal(end)))


def curate_frame(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Final version of every update taking effect in the UTC window ``[start, end)``."""
    return curate_updates(tables.bronze_updates(spark, root), start, end)


CURATE_FRAME_SQL = f"""SELECT *, {utc_date_sql('event_ts')} AS dt FROM ({CURATED}) w
WHERE event_ts >= TIMESTAMP '2025-10-10 00:00:00' AND event_ts < TIMESTAMP '2025-10-11 00:00:00'"""

__all__ = [
    "add_time_partitions",
    "cast_columns",
    "clamp_window",
    "clean_labels",
    "coerce_timestamps",
    "conform_versions",
    "curate_frame",
    "curate_updates",
    "curated_updates",
    "drop_incomplete",
    "fill_missing_columns",
    "first_non_null",
    "keep_latest_by_business_key",
    "keep_latest_by_uid",
    "normalize_updates",
    "normalized_updates",
]
