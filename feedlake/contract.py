"""Schemas and orderings shared by every stage of the feed.

The normalized price update record has 13 columns.  A row is usable only with an
``event_uid``, an ``event_ts`` and an ``odds`` value; several revisions of one
update share an ``event_uid`` and the latest one wins.
"""

from __future__ import annotations

from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("event_uid", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("league", T.StringType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("odds", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("source_topic", T.StringType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# Silver adds the UTC event date as its second partition column.
SILVER_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("dt", T.StringType())])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
SILVER_PARTITIONS = ["league", "dt"]

REQUIRED_COLUMNS = ("event_uid", "event_ts", "odds")

UPDATE_KEY = ("event_uid",)
BUSINESS_KEY = ("game_id", "player_id", "market", "model_version")
LINE_KEY = ("game_id", "player_id", "market")

# Latest-revision order: each column descending with nulls losing.  The first
# three decide; the rest only break ties so that the winner is deterministic.
LATEST_ORDER = (
    "event_ts",
    "ingest_ts",
    "source_offset",
    "odds",
    "model_version",
    "source_topic",
    "source_partition",
    "game_id",
    "team_id",
    "player_id",
    "league",
    "market",
    "event_uid",
)

# Raw landed rows: every field is text except the lineage position columns.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("event_uid", T.StringType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("ingest_ts", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("odds", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("source_topic", T.StringType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("dt", T.StringType()),
        T.StructField("hour", T.StringType()),
    ]
)

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

# Column layout of Spark's Kafka source, so that a broker, a file stream and a
# batch DataFrame are interchangeable.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("headers", HEADER_TYPE),
    ]
)

# Fields an internal update may carry that partners must never see.
INTERNAL_FIELDS = ("internal_notes", "debug_fields", "pii_temp")

INTERNAL_TOPIC_PREFIX = "odds.updates.internal."
PUBLIC_TOPIC_PREFIX = "odds.updates.public."
PUBLIC_DLQ_TOPIC = "odds.updates.public.dlq"
VENDOR_TOPIC_PREFIX = "vendor.raw.events."
RAW_TOPIC_PREFIX = "raw.events."
RAW_DLQ_TOPIC = "raw.events.dlq"

# Stored tables of the feed, declared so that reads need no schema inference.
LEGACY_SCHEMA = T.StructType(
    [
        T.StructField("event_uid", T.StringType()),
        T.StructField("event_ts", T.LongType()),
        T.StructField("ingest_ts", T.LongType()),
        T.StructField("league", T.StringType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("odds", T.DoubleType()),
        T.StructField("source_topic", T.StringType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("hour", T.StringType()),
    ]
)

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("consumer_group", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

GAMES_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("home_team_id", T.StringType()),
        T.StructField("away_team_id", T.StringType()),
        T.StructField("scheduled_start", T.TimestampType()),
        T.StructField("venue", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TEAMS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("team_id", "league", "city", "name", "abbreviation", "conference")]
)

PLAYERS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("player_id", "team_id", "league", "full_name", "position")]
    + [
        T.StructField("jersey", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)

SETTLEMENTS_SCHEMA = T.StructType(
    [
        T.StructField("settlement_id", T.LongType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("settled_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "bronze_updates": BRONZE_SCHEMA,
    "bronze_legacy": LEGACY_SCHEMA,
    "silver_prior": SILVER_SCHEMA,
    "odds_messages": ENVELOPE_SCHEMA,
    "vendor_messages": ENVELOPE_SCHEMA,
    "offset_commits": COMMITS_SCHEMA,
    "games": GAMES_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "players": PLAYERS_SCHEMA,
    "settlements": SETTLEMENTS_SCHEMA,
}
