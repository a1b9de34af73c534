"""Structured Streaming pipelines over topic streams.

Each function takes a streaming DataFrame of envelopes plus sink and
checkpoint locations, starts the query and returns it.  With the default
trigger (all available input) the call returns when the input is processed;
pass ``trigger={"processingTime": "60 seconds"}`` to run continuously.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.contract import (
    INTERNAL_FIELDS,
    PUBLIC_DLQ_TOPIC,
    RAW_DLQ_TOPIC,
    RECORD_COLUMNS,
)
from feedlake.functions.time import parse_timestamp, utc_date, utc_hour
from feedlake.operators import messages as msg
from feedlake.operators.enrich import roster_spells, roster_team
from feedlake.plans.curation import merge_latest
from feedlake.sources import fs
from feedlake.sources.lake import write_partitions
from feedlake.streaming import sinks

# Landed files close at this many records, or at each trigger (pass
# BRONZE_TRIGGER to land continuously, closing files every 60 seconds).
BRONZE_RECORDS_PER_FILE = 10_000
BRONZE_TRIGGER = {"processingTime": "60 seconds"}
#: Files at most for the few dead letters of a micro-batch.
DEAD_LETTER_FILES = 8
INTERNAL_DLQ_TOPIC = "odds.updates.internal.dlq"


def internal_updates(stream: DataFrame, keep: Sequence[str] = ("timestamp",)) -> tuple[DataFrame, DataFrame]:
    """(good typed updates, dead envelopes) of the internal league topics.

    Good updates have no error and are not tombstones; their lineage columns
    are filled from the envelope, and ``keep`` envelope columns ride along.
    Dead envelopes carry ``error``.
    """
    decoded = msg.decode_records(msg.select_topics(stream))
    good = msg.update_records(decoded.where(~F.col("tombstone")), keep)
    dead = decoded.where(F.col("error").isNotNull())
    return good, dead


def land_bronze(
    stream: DataFrame,
    bronze_root: str,
    dead_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    records_per_file: int = BRONZE_RECORDS_PER_FILE,
) -> StreamingQuery:
    """Land good updates as Parquet under league, UTC date and hour of the envelope time.

    Tombstones are skipped; undecodable messages go to a dead-letter folder.  Each
    micro-batch is decoded once and then written to both places, dead letters first, in
    folders of its own delivery.  A batch counts as done when both are written; one that stopped before is
    written again in full, over the same folders, so a restart neither loses nor repeats
    rows.  Files close at ``records_per_file`` records or at each trigger, and an hour
    with very many rows is written by several tasks.
    """
    decoded = msg.decode_records(msg.drop_tombstones(msg.select_topics(stream)))
    # Good updates need their typed payload only, dead letters only the raw message.
    raw = {c: F.when(F.col("error").isNotNull(), F.col(c)) for c in ("key", "value", "headers")}

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delivery = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        letters = f"{dead_root}/delivery={delivery}"
        begun_before = fs.exists(spark, letters)
        once = batch.persist()
        try:
            dead = once.where(F.col("error").isNotNull())
            dead.select("key", "value", "topic", "partition", "offset", "timestamp", "error", msg.error_headers(dead, "land").alias("headers")).coalesce(
                DEAD_LETTER_FILES
            ).write.mode("overwrite").parquet(letters)
            good = msg.update_records(once)
            landed = good.select(*RECORD_COLUMNS, utc_date("timestamp").alias("dt"), utc_hour("timestamp").alias("hour"), F.lit(delivery).alias("delivery"))
            # Ranges of about one file's records keep an hour in one task or, if it has very many, in a few.
            files = -(-good.count() // records_per_file) or 1
            ranges = landed.repartitionByRange(files, "league", "dt", "hour", "source_partition", "source_offset")
            write_partitions(ranges, bronze_root, ("league", "dt", "hour", "delivery"), records_per_file, replace=begun_before)
        finally:
            once.unpersist()

    return sinks.run(decoded.withColumns(raw).writeStream.foreachBatch(land), checkpoint, trigger)


def publish_public(stream: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Internal to public topics: decode, strip internal fields, keep only record fields, rename.

    Failures go to the public dead-letter topic with error headers; tombstones
    are forwarded to the public topic.  Output is one file sink partitioned by
    destination topic.
    """
    decoded = msg.decode_records(msg.select_topics(stream), keep_parsed=True)
    publishable = F.col("error").isNull() & ~F.col("tombstone")
    allowed = msg.publish_fields(
        decoded, drop=INTERNAL_FIELDS, keep=RECORD_COLUMNS, is_object=publishable, parsed=F.col("parsed")
    ).drop("parsed")
    good = F.col("error").isNull()
    out = allowed.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.when(good, msg.public_topic("topic")).otherwise(F.lit(PUBLIC_DLQ_TOPIC)).alias("topic"),
        "key",
        F.when(good & ~F.col("tombstone"), F.col("public_value").cast("binary"))
        .when(good, F.lit(None).cast("binary"))
        .otherwise(F.col("value")).alias("value"),
        F.when(good, F.col("headers")).otherwise(msg.error_headers(allowed, "sanitize")).alias("headers"),
        "error",
        F.when(good & ~F.col("tombstone"), F.col("fields")).alias("fields"),
    )
    writer = out.writeStream.format("parquet").option("path", sink_root).partitionBy("topic")
    return sinks.run(writer, checkpoint, trigger)


def ingest_vendor(stream: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Vendor topics to raw topics: decode, divert failures, key by game, add headers, rename.

    Values pass through unchanged.  Good rows and tombstones go to
    ``raw.events.<name>``; errors to ``raw.events.dlq`` with their raw key and
    value plus error, stage and origin headers.
    """
    vendor = msg.select_topics(stream, msg.VENDOR_TOPIC_PATTERN)
    decoded = msg.decode_records(vendor, msg.VENDOR_FIELDS, msg.VENDOR_REQUIRED)
    good_row = F.col("payload").isNotNull()
    raw_topic = msg.raw_topic("topic")
    # Header values come from the decoded payload (integers print as their digits).
    added = {f"h_{n}": F.col(f"payload.{n}").cast("string") for n in msg.VENDOR_HEADERS}
    header_array = F.concat(
        F.coalesce(F.col("headers"), F.array().cast(stream.schema["headers"].dataType)),
        msg.header_list({n: added[f"h_{n}"] for n in msg.VENDOR_HEADERS}),
    )
    is_dead = F.col("error").isNotNull()
    out = decoded.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "timestamp",
        F.when(is_dead, F.lit(RAW_DLQ_TOPIC)).otherwise(raw_topic).alias("topic"),
        F.when(good_row, F.col("payload.game_id").cast("binary")).otherwise(F.col("key")).alias("key"),
        "value",
        F.when(is_dead, msg.error_headers(decoded, "ingest")).otherwise(header_array).alias("headers"),
        "error",
        *[c.alias(name) for name, c in added.items()],
    )
    writer = out.writeStream.format("parquet").option("path", sink_root).partitionBy("topic")
    return sinks.run(writer, checkpoint, trigger)


def publish_topics(stream: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write non-tombstone internal messages to their public topic, as a file-backed topic sink.

    Each micro-batch is written to its own batch folder, partitioned by
    destination topic and sorted by key and offset, so a key's records keep
    offset order; a key with very many records continues in the next file, in
    the order of file names.  A replayed batch replaces its folder.
    """
    rows = msg.drop_tombstones(msg.select_topics(stream)).select(
        msg.public_topic("topic").alias("topic"), "key", "value", "headers", "partition", "offset"
    )

    def prepare(batch: DataFrame, _batch_id: int) -> DataFrame:
        order = ("topic", "key", "partition", "offset")
        return batch.repartitionByRange(*order).sortWithinPartitions(*order)

    writer = rows.writeStream.foreachBatch(sinks.batch_folders(sink_root, prepare, ("topic",)))
    return sinks.run(writer, checkpoint, trigger)


def merge_into_silver(
    spark: SparkSession, stream: DataFrame, silver_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of good internal updates into Silver, latest revision per uid.

    The merge is idempotent, so a replayed micro-batch changes nothing, and the
    result does not depend on how the stream is cut into micro-batches.
    """
    good, _dead = internal_updates(stream)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_latest(spark, batch.select(*RECORD_COLUMNS), silver_root)

    writer = good.select(*RECORD_COLUMNS).writeStream.foreachBatch(merge)
    return sinks.run(writer, checkpoint, trigger)


LINE = ["game_id", "player_id", "market"]


def latest_price_state(stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the current price of every line in Spark's state store, for ``read_latest_price_state``."""
    good, _dead = internal_updates(stream)
    packed = F.struct("event_ts", "ingest_ts", "source_offset", "event_uid", "odds", "model_version")
    return sinks.keep_state(good.groupBy(*LINE).agg(F.max(packed), F.count(F.lit(1))), checkpoint, trigger)


def read_latest_price_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The current price of every line, with the number of its updates so far."""
    latest = [F.col(f"value.max.{c}").alias(c) for c in ("event_uid", "event_ts", "odds", "model_version")]
    return sinks.read_state(spark, checkpoint).select("key.*", *latest, F.col("value.count").alias("updates"))


def windowed_partials(
    stream: DataFrame,
    out_root: str,
    checkpoint: str,
    group: Sequence[Column | str],
    aggs: Sequence[Column],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per micro-batch partial aggregates, one folder per batch id.

    Readers combine the partials, so an update that arrives late, in any
    order, still counts in its window; nothing is dropped behind a watermark.
    """
    good, _dead = internal_updates(stream)

    def prepare(batch: DataFrame, _batch_id: int) -> DataFrame:
        return batch.groupBy(*group).agg(*aggs)

    writer = good.writeStream.foreachBatch(sinks.batch_folders(out_root, prepare))
    return sinks.run(writer, checkpoint, trigger)


def hourly_counts(stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Updates per league in one-hour tumbling windows of event time, for ``read_hourly_counts``.

    No row is ever dropped as late: Spark keeps one small counter row per
    (league, hour) in its state store.
    """
    good, _dead = internal_updates(stream)
    finite = F.when(~F.isnan("odds"), F.col("odds"))
    windows = good.groupBy("league", F.window("event_ts", "1 hour"))
    return sinks.keep_state(windows.agg(F.count(F.lit(1)), F.min(finite), F.max(finite)), checkpoint, trigger)


def read_hourly_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The current counts of every league and hour."""
    league, window = (F.col("key").getField(name) for name in ("league", "window"))
    return sinks.read_state(spark, checkpoint).select(
        league.alias("league"), window["start"].alias("window_start"), window["end"].alias("window_end"),
        F.col("value.count").alias("updates"), F.col("value.min").alias("min_odds"), F.col("value.max").alias("max_odds"),
    )


#: How soon a new price should follow a vendor event.
ANSWER_MICROS = 5_000_000
_WATCHED = "source_topic string, source_partition int, source_offset long, arrived_at timestamp, league string, game_id string, event_type string"


def watch_prices(events: DataFrame, prices: DataFrame, events_root: str, checkpoint: str, trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Follow vendor events and prices, for ``read_unpriced``.

    Good events are stored. Of the prices, Spark's state store keeps the first and last time in each
    slot of ``ANSWER_MICROS`` for every game, which is all it takes to tell whether one came in time.
    """
    decoded = msg.decode_records(msg.select_topics(events, msg.VENDOR_TOPIC_PATTERN), msg.VENDOR_FIELDS, msg.VENDOR_REQUIRED)
    good = decoded.where(F.col("error").isNull() & ~F.col("tombstone")).select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("timestamp").alias("arrived_at"), F.lower("payload.league").alias("league"), "payload.game_id", "payload.event_type",
    )
    stored = sinks.run(good.writeStream.format("parquet").option("path", events_root), f"{checkpoint}/events", trigger)
    updates, _dead = internal_updates(prices)
    timed = updates.select("game_id", F.unix_micros("timestamp").alias("at")).withColumn("slot", F.floor(F.col("at") / ANSWER_MICROS))
    slots = timed.groupBy("game_id", "slot").agg(F.min("at"), F.max("at"))
    return stored, sinks.keep_state(slots, f"{checkpoint}/prices", trigger)


def read_unpriced(spark: SparkSession, events_root: str, checkpoint: str) -> DataFrame:
    """The events so far that no price of their game answered within ``ANSWER_MICROS``, each once.

    An answer lies in the event's own slot, not before it, or in the next one, not too late. So each event
    is looked up twice by game and slot, however many prices a game has.
    """
    position = ["source_topic", "source_partition", "source_offset"]
    events = spark.read.schema(_WATCHED).parquet(events_root).dropDuplicates(position).withColumn("at", F.unix_micros("arrived_at"))
    prices = sinks.read_state(spark, f"{checkpoint}/prices").select("key.*", F.col("value.min").alias("first_at"), F.col("value.max").alias("last_at"))
    slot = F.floor(F.col("at") / ANSWER_MICROS)
    own = prices.select("game_id", "slot", "last_at")
    following = prices.select("game_id", (F.col("slot") - 1).alias("slot"), "first_at")
    looked_up = events.withColumn("slot", slot).join(own, ["game_id", "slot"], "left").join(following, ["game_id", "slot"], "left")
    answered = (F.col("last_at") >= F.col("at")) | (F.col("first_at") <= F.col("at") + ANSWER_MICROS)
    return looked_up.where(~F.coalesce(answered, F.lit(False))).select(*position, "arrived_at", "league", "game_id", "event_type")


def enrich_static(
    stream: DataFrame, games: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Stream-static left join of good updates with game metadata; one output row per update."""
    good, _dead = internal_updates(stream, ("topic", "partition", "offset"))
    g = games.select("game_id", "home_team_id", "away_team_id", "scheduled_start")
    joined = good.join(g, "game_id", "left")
    minutes = F.floor((F.unix_micros("scheduled_start") - F.unix_micros("event_ts")) / F.lit(60_000_000)).cast("long")
    out = joined.select(
        "topic", "partition", "offset", "event_uid", "game_id", "market", "odds", "event_ts",
        "home_team_id", "away_team_id", "scheduled_start", minutes.alias("minutes_to_start"),
    )
    writer = out.writeStream.format("parquet").option("path", sink_root)
    return sinks.run(writer, checkpoint, trigger)


def vendor_updates(stream: DataFrame) -> DataFrame:
    """Vendor events of the league topics as typed columns, without tombstones.

    An event that fails decoding has its reason in ``decode_error``, nulls in the
    event's columns, and its message in ``raw_key`` and ``raw_value``.
    """
    vendor = msg.select_topics(stream, msg.VENDOR_TOPIC_PATTERN)
    decoded = msg.decode_records(vendor, msg.VENDOR_FIELDS, msg.VENDOR_REQUIRED)
    stats = F.col("payload.stats")
    events = decoded.where(~F.col("tombstone"))
    return events.select(
        F.col("error").alias("decode_error"),
        F.when(F.col("error").isNotNull(), F.col("key")).alias("raw_key"),
        F.when(F.col("error").isNotNull(), F.col("value")).alias("raw_value"),
        F.col("payload.event_id").alias("event_id"),
        F.lower("payload.league").alias("league"),
        F.col("payload.game_id").alias("game_id"),
        F.col("payload.team_id").alias("team_id"),
        F.col("payload.player_id").alias("player_id"),
        F.col("payload.event_type").alias("event_type"),
        parse_timestamp(F.col("payload.occurred_at")).alias("occurred_at"),
        F.lower(F.try_variant_get(stats, "$.market_hint", "string")).alias("market"),
        F.try_variant_get(stats, "$.value", "double").alias("stat_value"),
        F.col("payload.model_version").alias("model_version"),
        F.col("timestamp"),
        F.col("topic").alias("vendor_topic"),
        F.col("partition").alias("vendor_partition"),
        F.col("offset").alias("vendor_offset"),
    )


def enrich_and_price(
    events: DataFrame,
    games: DataFrame,
    teams: DataFrame,
    players: DataFrame,
    price: Column,
) -> DataFrame:
    """Vendor events enriched with game, team and roster data, priced by ``price``.

    All joins are left joins against static reference tables on unique keys
    (the roster as one list per player), so each event stays one row.  ``price`` is any Column over the enriched columns giving American
    odds; rows it leaves null are unpriced.
    """
    g = games.select(
        "game_id", "home_team_id", "away_team_id", "scheduled_start", F.col("status").alias("game_status")
    )
    t = teams.select("team_id", F.col("city").alias("team_city"), F.col("name").alias("team_name"))
    enriched = events.join(g, "game_id", "left").join(t, "team_id", "left").join(roster_spells(players), "player_id", "left")
    with_roster = enriched.withColumn("roster_team_id", roster_team(F.col("occurred_at"))).drop("spells")
    return with_roster.withColumn("odds", price)


def internal_envelopes(priced: DataFrame) -> DataFrame:
    """Priced events as internal odds-topic envelopes, keyed by game, with headers.

    Priced rows go to ``odds.updates.internal.<league>``; unpriced ones to the
    internal dead-letter topic with error 'unpriced'.  Events that failed decoding
    go there too, with their reason and their key and value unchanged.  Headers of
    dead letters hold the error context.
    """
    record = F.struct(
        F.concat(F.lit("ve-"), F.col("event_id").cast("string")).alias("event_uid"),
        F.unix_millis("occurred_at").alias("event_ts"),
        F.unix_millis("timestamp").alias("ingest_ts"),
        "league", "game_id", "team_id", "player_id", "market", "odds", "model_version",
        F.lit(None).cast("string").alias("source_topic"),
        F.lit(None).cast("int").alias("source_partition"),
        F.lit(None).cast("long").alias("source_offset"),
    )
    failed = F.col("decode_error").isNotNull()
    priced_ok = ~failed & F.col("odds").isNotNull() & F.col("league").isNotNull()
    error = F.coalesce("decode_error", F.when(~priced_ok, F.lit("unpriced")))
    context = msg.error_context(error, "enrich", "vendor_topic", "vendor_partition", "vendor_offset")
    fields = ("league", "game_id", "player_id", "model_version")
    headers = msg.header_list({n: F.col(n) for n in fields})
    return priced.select(
        F.when(failed, F.col("raw_key")).otherwise(F.col("game_id").cast("binary")).alias("key"),
        F.when(failed, F.col("raw_value")).otherwise(F.to_json(record).cast("binary")).alias("value"),
        F.when(priced_ok, F.concat(F.lit("odds.updates.internal."), F.col("league")))
        .otherwise(F.lit(INTERNAL_DLQ_TOPIC)).alias("topic"),
        F.when(error.isNotNull(), context).otherwise(headers).alias("headers"),
        error.alias("error"),
        "vendor_topic", "vendor_partition", "vendor_offset",
        "home_team_id", "away_team_id", "scheduled_start", "game_status", "team_city", "team_name", "roster_team_id",
    )


class PriceModel(NamedTuple):
    """Current prices by game, player and market, and the Column that prices an event joined with them."""

    prices: DataFrame
    price: Column


def enrich_and_publish(
    stream: DataFrame, games: DataFrame, teams: DataFrame, players: DataFrame, current_prices: Callable[[], PriceModel],
    sink_root: str, checkpoint: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Vendor events to internal odds topics: enrich, price by the model of the moment, add headers, publish per league.

    ``current_prices`` is called for every micro-batch, so a price that changes counts from the
    next batch on.  Each batch is written to a folder of its own, which a replay replaces.
    """

    def publish(batch: DataFrame, _batch_id: int) -> DataFrame:
        model = current_prices()
        own = model.prices.withColumnsRenamed({c: f"priced_{c}" for c in LINE})
        same_line = reduce(and_, [F.col(c).eqNullSafe(F.col(f"priced_{c}")) for c in LINE])
        priced = batch.join(own, same_line, "left").drop(*[f"priced_{c}" for c in LINE])
        return internal_envelopes(enrich_and_price(priced, games, teams, players, model.price))

    writer = vendor_updates(stream).writeStream.foreachBatch(sinks.batch_folders(sink_root, publish, ("topic",)))
    return sinks.run(writer, checkpoint, trigger)


def read_published(spark: SparkSession, sink_root: str) -> DataFrame:
    """Everything that ``enrich_and_publish`` has written."""
    return spark.read.option("basePath", sink_root).parquet(sink_root)
