"""Jobs over the message tables: decoding, dead letters, routing and topic health.

Each job takes ``(spark, root)`` and returns a lazy DataFrame; ``*_SQL``
constants give the same results in DuckDB SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.contract import ENVELOPE_SCHEMA, PUBLIC_DLQ_TOPIC
from feedlake.functions.time import parse_timestamp
from feedlake.operators import messages as msg
from feedlake.operators import reports
from feedlake.session import run_dir
from feedlake.sources import tables
#: How long the internal topics keep a message.
RETENTION = "12 hours"

DECODED_COLUMNS = [
    "event_uid", "event_ts", "ingest_ts", "league", "game_id", "team_id",
    "player_id", "market", "odds", "model_version",
]


def decoded_updates(spark: SparkSession, root: str) -> DataFrame:
    """Every internal odds message with ``tombstone``, ``error`` and typed ``payload``."""
    return msg.decode_records(tables.odds_messages(spark, root))


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Each odds message decoded into a typed update, or marked with why it could not be."""
    d = decoded_updates(spark, root)
    p = "payload."
    typed = [F.col(p + c).alias(c) for c in DECODED_COLUMNS]
    typed[1] = F.timestamp_millis(F.col(p + "event_ts")).alias("event_ts")
    typed[2] = F.timestamp_millis(F.col(p + "ingest_ts")).alias("ingest_ts")
    return d.select("topic", "partition", "offset", "tombstone", "error", *typed)


def split_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Write good odds messages to the main sink and those that fail decoding, with error context, to the dead-letter sink.

    Both sinks are partitions of one table, so each message is decoded once and no stop can
    leave one of them behind.  Returns the dead letters as stored.
    """
    work = run_dir(spark, "split-dead-letters")
    marked = msg.mark_dead_letters(decoded_updates(spark, root), PUBLIC_DLQ_TOPIC, "sanitize")
    stored = marked.select(*ENVELOPE_SCHEMA.fieldNames(), "error", "stage", "dlq_topic", "dlq_headers", F.when(F.col("error").isNull(), "main").otherwise("dead-letters").alias("sink"))
    stored.write.partitionBy("sink").parquet(f"{work}/messages")
    dead = spark.read.schema(stored.schema).parquet(f"{work}/messages").where(F.col("sink") == "dead-letters")
    return dead.select("topic", "partition", "offset", "key", "value", "error", "stage", "dlq_topic")


def key_by_game(spark: SparkSession, root: str) -> DataFrame:
    """Vendor messages keyed by their payload's game id."""
    return msg.key_by(tables.vendor_messages(spark, root), "game_id").select("topic", "partition", "offset", "key", "value")


def add_headers(spark: SparkSession, root: str) -> DataFrame:
    """Vendor messages with league, game, event id and model version copied into headers."""
    return msg.add_headers(tables.vendor_messages(spark, root), msg.VENDOR_HEADERS).select(
        "topic", "partition", "offset", "headers"
    )


def route_topics(spark: SparkSession, root: str) -> DataFrame:
    """The public topic name of every odds message."""
    return tables.odds_messages(spark, root).select(
        "topic", "partition", "offset", msg.public_topic("topic").alias("out_topic")
    )


def strip_internal_fields(spark: SparkSession, root: str) -> DataFrame:
    """Payloads without their internal-only fields, for decodable JSON-object values."""
    out = msg.strip_fields(tables.odds_messages(spark, root))
    return out.where(F.col("fields").isNotNull()).select("topic", "partition", "offset", "fields", "public_value")


def drop_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Odds messages without the tombstones (null values)."""
    return msg.drop_tombstones(tables.odds_messages(spark, root))


def read_topics_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Odds messages on the internal league topics, dead-letter topics excluded."""
    return msg.select_topics(tables.odds_messages(spark, root))


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters per source topic and error kind."""
    d = decoded_updates(spark, root).where(F.col("error").isNotNull())
    per_message = d.groupBy("topic", "error", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    return per_message.groupBy("topic", "error").agg(
        F.sum("n").alias("messages"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("t0").alias("first_seen"),
        F.max("t1").alias("last_seen"),
    )


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: messages, distinct messages, and how many arrived more than once."""
    cols = ["topic", "partition", "offset"]
    both = tables.odds_messages(spark, root).select(*cols).unionByName(tables.vendor_messages(spark, root).select(*cols))
    per_message = both.groupBy(*cols).count()
    per_topic = per_message.groupBy("topic").agg(
        F.sum("count").alias("messages"), F.count(F.lit(1)).alias("distinct_messages")
    )
    redelivered = F.col("messages") - F.col("distinct_messages")
    return per_topic.select(
        "topic",
        "messages",
        "distinct_messages",
        redelivered.alias("redelivered"),
        (redelivered.cast("double") / F.col("messages").cast("double")).alias("redelivery_rate"),
    )


def retention_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages that expired from the internal topics before a consumer group had read them."""
    commits = tables.offset_commits(spark, root)
    now = commits.select(F.max("committed_at")).scalar()
    messages = msg.select_topics(tables.odds_messages(spark, root))
    return reports.retention_loss(messages, msg.select_topics(commits), RETENTION, now)


def decoded_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Vendor messages on the league event topics (not dead letters), decoded."""
    vendor = msg.select_topics(tables.vendor_messages(spark, root), msg.VENDOR_TOPIC_PATTERN)
    return msg.decode_records(vendor, msg.VENDOR_FIELDS, msg.VENDOR_REQUIRED)


def vendor_event_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Good vendor events per league and event type, with the games they cover."""
    good = decoded_vendor(spark, root).where(F.col("payload").isNotNull()).dropDuplicates(["topic", "partition", "offset"])
    rows = good.select(
        F.lower("payload.league").alias("league"),
        F.col("payload.event_type").alias("event_type"),
        F.col("payload.game_id").alias("game_id"),
        parse_timestamp(F.col("payload.occurred_at")).alias("occurred_at"),
    )
    return rows.groupBy("league", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("game_id").alias("games"),
        F.min("occurred_at").alias("first_seen"),
        F.max("occurred_at").alias("last_seen"),
    )


def vendor_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field and JSON type that the vendor sends on each league topic, with its share of the messages.

    A new field, a field that vanishes or one that changes its type shows here before it breaks consumers.
    """
    return msg.schema_profile(msg.select_topics(tables.vendor_messages(spark, root), msg.VENDOR_TOPIC_PATTERN))


def partition_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic partition against the topic's mean, exposing hot keys."""
    per = tables.odds_messages(spark, root).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("topic")
    total = F.sum("messages").over(w)
    parts = F.count(F.lit(1)).over(w)
    return per.select(
        "topic",
        "partition",
        "messages",
        (F.col("messages") / total).alias("share"),
        (F.col("messages") / (total / parts)).alias("skew_ratio"),
    )


def consumer_lag(spark: SparkSession, root: str, threshold: int = 1000) -> DataFrame:
    """Backlog per consumer group and topic; flags groups above the scale-out threshold."""
    cols = ["topic", "partition", "offset"]
    messages = tables.odds_messages(spark, root).select(*cols).unionByName(tables.vendor_messages(spark, root).select(*cols))
    return reports.consumer_lag(messages, tables.offset_commits(spark, root), threshold)


# Reference SQL (DuckDB) ------------------------------------------------------

_KIND_TYPES = {
    msg.STRING: "'VARCHAR'",
    msg.INTEGER: "'BIGINT', 'UBIGINT'",
    msg.NUMBER: "'BIGINT', 'UBIGINT', 'DOUBLE'",
    msg.OBJECT: "'OBJECT'",
}


def _decoded_sql(table: str, fields, required, where: str = "TRUE") -> str:
    type_ok = " AND ".join(
        f"coalesce(json_type(js, '$.{n}'), 'NULL') IN ('NULL', {_KIND_TYPES[k]})" for n, k in fields.items()
    )
    present = " AND ".join(f"json_extract(js, '$.{n}') IS NOT NULL AND json_type(js, '$.{n}') <> 'NULL'" for n in required)

    def val(n, k):
        if k == msg.STRING:
            return f"json_extract_string(js, '$.{n}')"
        if k == msg.INTEGER:
            return f"TRY_CAST(json_extract(js, '$.{n}') AS BIGINT)"
        if k == msg.NUMBER:
            return f"TRY_CAST(json_extract(js, '$.{n}') AS DOUBLE)"
        return f"CAST(json_extract(js, '$.{n}') AS VARCHAR)"

    values = ", ".join(f"CASE WHEN error IS NULL AND NOT tombstone THEN {val(n, k)} END AS p_{n}" for n, k in fields.items())
    return f"""WITH m AS (SELECT *, try(decode(value)) AS txt FROM {table} WHERE {where}),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS js FROM m),
e AS (SELECT *, value IS NULL AS tombstone,
  CASE WHEN value IS NULL THEN NULL
       WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'malformed'
       WHEN NOT ({type_ok}) THEN 'type_mismatch'
       WHEN NOT ({present}) THEN 'missing_required' END AS error FROM j)
SELECT *, {values} FROM e"""


DECODED_UPDATES_SQL = _decoded_sql("odds_messages", msg.UPDATE_FIELDS, msg.UPDATE_REQUIRED)

DECODE_RECORDS_SQL = f"""SELECT topic, partition, "offset", tombstone, error, p_event_uid AS event_uid,
  make_timestamp(p_event_ts * 1000) AS event_ts, make_timestamp(p_ingest_ts * 1000) AS ingest_ts,
  p_league AS league, p_game_id AS game_id, p_team_id AS team_id, p_player_id AS player_id, p_market AS market,
  p_odds AS odds, p_model_version AS model_version FROM ({DECODED_UPDATES_SQL}) d"""

SPLIT_DEAD_LETTERS_SQL = f"""SELECT topic, partition, "offset", key, value, error, 'sanitize' AS stage,
  'odds.updates.public.dlq' AS dlq_topic FROM ({DECODED_UPDATES_SQL}) d WHERE error IS NOT NULL"""

_VENDOR_JSON = """WITH m AS (SELECT *, try(decode(value)) AS txt FROM vendor_messages),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js FROM m)"""

KEY_BY_GAME_SQL = f"""{_VENDOR_JSON}
SELECT topic, partition, "offset",
  CASE WHEN json_type(js, '$.game_id') = 'VARCHAR' THEN encode(json_extract_string(js, '$.game_id')) END AS key, value
FROM j"""

ADD_HEADERS_SQL = f"""{_VENDOR_JSON}
SELECT topic, partition, "offset", list_concat(headers, list_filter([
  {{'key': 'league', 'value': encode(json_extract_string(js, '$.league'))}},
  {{'key': 'game_id', 'value': encode(json_extract_string(js, '$.game_id'))}},
  {{'key': 'event_id', 'value': encode(json_extract_string(js, '$.event_id'))}},
  {{'key': 'model_version', 'value': encode(json_extract_string(js, '$.model_version'))}}
], lambda h: h.value IS NOT NULL)) AS headers FROM j"""

ROUTE_TOPICS_SQL = r"""SELECT topic, partition, "offset",
  CASE WHEN regexp_matches(topic, '^odds\.updates\.internal\.[^.]+$')
       THEN 'odds.updates.public.' || substr(topic, length('odds.updates.internal.') + 1) ELSE topic END AS out_topic
FROM odds_messages"""

_MESSAGES = 'SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM odds_messages'

DROP_TOMBSTONES_SQL = f"SELECT * FROM ({_MESSAGES}) m WHERE value IS NOT NULL"

READ_TOPICS_PATTERN_SQL = rf"""SELECT * FROM ({_MESSAGES}) m
WHERE regexp_matches(topic, '^odds\.updates\.internal\.[^.]+$') AND NOT ends_with(topic, '.dlq')"""

DEAD_LETTER_SUMMARY_SQL = f"""SELECT topic, error, count(*) AS messages, count(DISTINCT (partition, "offset")) AS distinct_offsets,
  make_timestamp(epoch_us(min("timestamp"))) AS first_seen, make_timestamp(epoch_us(max("timestamp"))) AS last_seen
FROM ({DECODED_UPDATES_SQL}) d WHERE error IS NOT NULL GROUP BY topic, error"""

REDELIVERY_REPORT_SQL = """WITH b AS (SELECT topic, partition, "offset" FROM odds_messages
                UNION ALL SELECT topic, partition, "offset" FROM vendor_messages),
t AS (SELECT topic, count(*) AS messages, count(DISTINCT (partition, "offset")) AS distinct_messages FROM b GROUP BY topic)
SELECT topic, messages, distinct_messages, messages - distinct_messages AS redelivered,
  CAST(messages - distinct_messages AS DOUBLE) / messages AS redelivery_rate FROM t"""

_VENDOR_DECODED_SQL = _decoded_sql(
    "vendor_messages", msg.VENDOR_FIELDS, msg.VENDOR_REQUIRED,
    r"regexp_matches(topic, '^vendor\.raw\.events\.[^.]+$') AND NOT ends_with(topic, '.dlq')",
)

VENDOR_EVENT_TYPE_MIX_SQL = f"""WITH g AS (SELECT DISTINCT topic, partition, "offset", lower(p_league) AS league,
    p_event_type AS event_type, p_game_id AS game_id, TRY_CAST(p_occurred_at AS TIMESTAMPTZ) AS occurred_at
  FROM ({_VENDOR_DECODED_SQL}) d WHERE error IS NULL AND NOT tombstone)
SELECT league, event_type, count(*) AS events, count(DISTINCT game_id) AS games,
  make_timestamp(epoch_us(min(occurred_at))) AS first_seen, make_timestamp(epoch_us(max(occurred_at))) AS last_seen
FROM g GROUP BY league, event_type"""

VENDOR_SCHEMA_PROFILE_SQL = r"""WITH RECURSIVE m AS (
  SELECT topic, partition, "offset", min("timestamp") AS t, min(try(decode(value))) AS js FROM vendor_messages
  WHERE regexp_matches(topic, '^vendor\.raw\.events\.[^.]+$') AND NOT ends_with(topic, '.dlq') GROUP BY topic, partition, "offset"),
o AS (SELECT topic, partition, "offset", t, CAST(js AS JSON) AS js FROM m WHERE CASE WHEN json_valid(js) THEN json_type(js) = 'OBJECT' END),
w AS (
  SELECT topic, partition, "offset", t, CAST(NULL AS VARCHAR) AS path, js FROM o
  UNION ALL
  SELECT topic, partition, "offset", t, CASE WHEN path IS NULL THEN k ELSE path || '.' || k END,
    json_extract(js, '/' || replace(replace(k, '~', '~0'), '/', '~1'))
  FROM (SELECT *, unnest(list_distinct(json_keys(js))) AS k FROM w WHERE json_type(js) = 'OBJECT') x),
f AS (SELECT DISTINCT topic, partition, "offset", t, path, CASE json_type(js) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'DOUBLE' THEN 'number' ELSE 'integer' END AS json_type
  FROM w WHERE path IS NOT NULL)
SELECT topic, path, json_type, count(*) AS messages, count(*) / (SELECT count(*) FROM o WHERE o.topic = f.topic) AS share,
  make_timestamp(epoch_us(min(t))) AS first_seen, make_timestamp(epoch_us(max(t))) AS last_seen FROM f GROUP BY topic, path, json_type"""

PARTITION_SKEW_REPORT_SQL = """WITH p AS (SELECT topic, partition, count(*) AS messages FROM odds_messages GROUP BY topic, partition)
SELECT topic, partition, messages, messages / sum(messages) OVER (PARTITION BY topic) AS share,
  messages / (sum(messages) OVER (PARTITION BY topic) / count(*) OVER (PARTITION BY topic)) AS skew_ratio FROM p"""

CONSUMER_LAG_SQL = """WITH m AS (SELECT topic, partition, "offset" FROM odds_messages UNION ALL
                SELECT topic, partition, "offset" FROM vendor_messages),
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM m GROUP BY topic, partition),
c AS (SELECT consumer_group, topic, partition, max(committed_offset) AS committed FROM offset_commits
      GROUP BY consumer_group, topic, partition),
pairs AS (SELECT DISTINCT consumer_group, topic FROM offset_commits),
pl AS (SELECT p.consumer_group, p.topic, e.partition,
         greatest(e.end_offset - coalesce(c.committed, 0), 0) AS lag, c.committed IS NULL AS uncommitted
       FROM pairs p JOIN ends e ON e.topic = p.topic
       LEFT JOIN c ON c.consumer_group = p.consumer_group AND c.topic = p.topic AND c.partition = e.partition)
SELECT p.consumer_group, p.topic, count(pl.partition) AS partitions, coalesce(sum(pl.lag), 0)::BIGINT AS lag,
  coalesce(max(pl.lag), 0)::BIGINT AS max_partition_lag,
  count(*) FILTER (WHERE pl.uncommitted) AS uncommitted_partitions, coalesce(sum(pl.lag), 0) > 1000 AS over_threshold
FROM pairs p LEFT JOIN pl ON pl.consumer_group = p.consumer_group AND pl.topic = p.topic
GROUP BY p.consumer_group, p.topic"""

RETENTION_LOSS_REPORT_SQL = """WITH c AS (SELECT * FROM offset_commits
  WHERE regexp_matches(topic, '^odds\\.updates\\.internal\\.[^.]+$') AND NOT ends_with(topic, '.dlq')),
m AS (SELECT topic, partition, "offset", min("timestamp") AS t FROM odds_messages GROUP BY topic, partition, "offset"
  HAVING min("timestamp") + INTERVAL 12 HOUR <= (SELECT max(committed_at) FROM offset_commits)),
j AS (SELECT g.consumer_group, g.topic, m.t, m.t IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c WHERE c.consumer_group = g.consumer_group
    AND c.topic = m.topic AND c.partition = m.partition AND c.committed_at <= m.t + INTERVAL 12 HOUR AND c.committed_offset > m."offset") AS lost
  FROM (SELECT DISTINCT consumer_group, topic FROM c) g LEFT JOIN m ON m.topic = g.topic)
SELECT consumer_group, topic, count(t) AS expired, count(*) FILTER (WHERE lost) AS lost,
  CASE WHEN count(t) > 0 THEN count(*) FILTER (WHERE lost) / count(t) END AS lost_share,
  make_timestamp(epoch_us(min(t) FILTER (WHERE lost))) AS first_lost_at, make_timestamp(epoch_us(max(t) FILTER (WHERE lost))) AS last_lost_at
FROM j GROUP BY consumer_group, topic"""
