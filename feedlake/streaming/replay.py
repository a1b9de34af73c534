"""A second chance for vendor events that failed on their way to the raw topics.

``ingest_vendor`` sets events aside in the raw dead-letter topic. ``replay_dead_letters`` repairs
those whose only fault is an event id given as text, publishes them to their raw topic and parks
the rest. What it writes is at the same time the ledger of what is done: each letter is written
once with its outcome, in one commit with its message, and later runs leave it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.contract import HEADER_TYPE, RAW_DLQ_TOPIC
from feedlake.operators import messages as msg
from feedlake.plans.messaging import _decoded_sql
from feedlake.session import run_dir
from feedlake.sources.lake import read_partitioned
from feedlake.streaming import pipelines
from feedlake.streaming.sources import table_stream

REPLAYED, DUPLICATE, PARKED = "replayed", "duplicate", "parked"
POSITION = ("source_topic", "source_partition", "source_offset")

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_topic", T.StringType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("headers", HEADER_TYPE),
        T.StructField("topic", T.StringType()),
    ]
)


def read_ledger(spark: SparkSession, ledger_root: str) -> DataFrame:
    """Every dead letter judged so far, with its outcome and the message written for it."""
    return read_partitioned(spark, ledger_root, LEDGER_SCHEMA, LEDGER_SCHEMA.fieldNames())


def judge_letters(letters: DataFrame, taken_ids: DataFrame) -> DataFrame:
    """Repair and judge dead letters of the raw topics, as rows of the ledger.

    ``letters`` has one row per source position, ``taken_ids`` the ``event_id`` of every event
    published before. Of several letters with one event id, the earliest by time and position
    is replayed; the others are duplicates.
    """
    own = {"topic": "source_topic", "partition": "source_partition", "offset": "source_offset"}
    repaired = letters.withColumn("repaired", F.coalesce(msg.repair_event_id("value"), F.col("value"))).drop("error", "topic")
    judged = msg.decode_records(repaired, msg.VENDOR_FIELDS, msg.VENDOR_REQUIRED, value_col="repaired").withColumn(
        "place", F.struct("timestamp", *POSITION)
    )
    # The few repaired ids can be broadcast to the many published ones, not the other way round.
    wanted = judged.where(F.col("error").isNull()).groupBy(F.col("payload.event_id").alias("event_id")).agg(F.min("place").alias("place"))
    taken = taken_ids.join(wanted.select("event_id"), "event_id", "left_semi").distinct()
    first = wanted.join(taken, "event_id", "left_anti").select("event_id", "place", F.lit(REPLAYED).alias("won"))
    rows = judged.withColumn("event_id", F.col("payload.event_id")).join(first, ["event_id", "place"], "left")
    outcome = F.when(F.col("error").isNotNull(), PARKED).otherwise(F.coalesce("won", F.lit(DUPLICATE)))
    replayed = outcome == REPLAYED
    before = msg.without_error_context("headers")
    context = msg.error_context("error", "replay", *(own[c] for c in ("topic", "partition", "offset")))
    headers = F.when(replayed, F.concat(before, msg.header_list({n: F.col(f"payload.{n}").cast("string") for n in msg.VENDOR_HEADERS})))
    return rows.select(
        *POSITION,
        outcome.alias("outcome"),
        "error",
        "event_id",
        F.when(replayed, F.col("payload.game_id").cast("binary")).otherwise(F.col("key")).alias("key"),
        F.when(replayed, F.col("repaired")).otherwise(F.col("value")).alias("value"),
        headers.when(outcome == PARKED, F.concat(before, context)).otherwise(F.col("headers")).alias("headers"),
        F.when(replayed, msg.raw_topic("source_topic")).when(outcome == PARKED, F.lit(RAW_DLQ_TOPIC)).alias("topic"),
    )


def replay_dead_letters(spark: SparkSession, raw_root: str, ledger_root: str) -> DataFrame:
    """Re-drive the dead letters of the raw topics' sink that the ledger does not hold yet; returns the ledger.

    Replayed events are written under their raw topic with their id as a JSON integer and the
    headers of ingested events, parked letters under the dead-letter topic with raw key, raw
    value and what is wrong with them. A letter and its outcome are one row of one commit, so a
    run that fails or runs again publishes nothing twice.
    """
    raw = spark.read.parquet(raw_root)
    ledger = read_ledger(spark, ledger_root)
    letters = raw.where(F.col("topic") == RAW_DLQ_TOPIC).join(ledger.select(*POSITION), [*POSITION], "left_anti")
    good_ids = raw.where((F.col("topic") != RAW_DLQ_TOPIC) & F.col("h_event_id").isNotNull()).select(F.col("h_event_id").cast("long").alias("event_id"))
    replayed_ids = ledger.where(F.col("outcome") == REPLAYED).select("event_id")
    judged = judge_letters(letters.dropDuplicates([*POSITION]), good_ids.union(replayed_ids))
    judged.write.mode("append").option("compression", "zstd").partitionBy("topic").parquet(ledger_root)
    return read_ledger(spark, ledger_root)


def replay_vendor_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the stored vendor messages, then re-drive those that failed; one row per dead letter."""
    work = run_dir(spark, "replay")
    pipelines.ingest_vendor(table_stream(spark, root, "vendor_messages"), f"{work}/raw", f"{work}/checkpoint")
    ledger = replay_dead_letters(spark, f"{work}/raw", f"{work}/ledger")
    key = F.when(F.col("outcome") == REPLAYED, F.col("key").cast("string"))
    return ledger.select(*POSITION, "outcome", "error", "event_id", "topic", key.alias("key"))


_TOPICS = r"regexp_matches(topic, '^vendor\.raw\.events\.[^.]+$') AND NOT ends_with(topic, '.dlq')"
_ONCE = f"""(SELECT DISTINCT ON (topic, partition, "offset") * FROM vendor_messages WHERE {_TOPICS})"""
_FIRST = _decoded_sql(_ONCE, msg.VENDOR_FIELDS, msg.VENDOR_REQUIRED)
_REPAIRED = f"""(SELECT * EXCLUDE (js, txt, id, tombstone, error, value), coalesce(encode(CAST(CASE WHEN regexp_full_match(id, 'E?[0-9]+')
    AND TRY_CAST(ltrim(id, 'E') AS BIGINT) IS NOT NULL
    THEN json_merge_patch(js, json_object('event_id', TRY_CAST(ltrim(id, 'E') AS BIGINT))) END AS VARCHAR)), value) AS value
  FROM (SELECT topic, partition, "offset", "timestamp", value, js, txt, tombstone, error,
    CASE WHEN json_type(js, '$.event_id') = 'VARCHAR' THEN json_extract_string(js, '$.event_id') END AS id
    FROM ({_FIRST}) f WHERE error IS NOT NULL) d)"""

#: One row per dead letter of the vendor's league topics with what became of it.
REPLAY_SQL = f"""WITH r AS ({_decoded_sql(_REPAIRED, msg.VENDOR_FIELDS, msg.VENDOR_REQUIRED)}),
g AS (SELECT DISTINCT p_event_id FROM ({_FIRST}) f WHERE error IS NULL AND NOT tombstone),
o AS (SELECT *, CASE WHEN error IS NOT NULL THEN 'parked'
    WHEN p_event_id IN (SELECT p_event_id FROM g)
      OR row_number() OVER (PARTITION BY error, p_event_id ORDER BY "timestamp", topic, partition, "offset") > 1 THEN 'duplicate'
    ELSE 'replayed' END AS outcome FROM r)
SELECT topic AS source_topic, partition AS source_partition, "offset" AS source_offset, outcome, error, p_event_id AS event_id,
  CASE outcome WHEN 'replayed' THEN 'raw.events.' || substr(topic, length('vendor.raw.events.') + 1) WHEN 'parked' THEN 'raw.events.dlq' END AS topic,
  CASE WHEN outcome = 'replayed' THEN p_game_id END AS key FROM o"""
