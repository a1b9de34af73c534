"""Message operators on envelopes built here (all payloads are made up for the tests)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from feedlake.contract import ENVELOPE_SCHEMA
from feedlake.operators import messages as msg
from feedlake.plans import messaging


def _env(spark, values, topic="odds.updates.internal.nba"):
    rows = [(None, None if v is None else v.encode("utf-8") if isinstance(v, str) else v, topic, 0, i, None, [])
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


GOOD = {"event_uid": "u1", "event_ts": 1759418560217, "ingest_ts": None, "league": "nba", "game_id": "G1",
        "market": "pts_over_1_5", "odds": -110}


def test_decode_errors_in_order(spark):
    values = [
        json.dumps(GOOD),
        None,
        "",
        '{"event_uid": "u1", "event_ts": 17',
        "[1, 2]",
        b"\xff\xfe junk",
        json.dumps({**GOOD, "odds": "n/a"}),
        json.dumps({**GOOD, "event_ts": "2025-10-01T00:00:00Z"}),
        json.dumps({k: v for k, v in GOOD.items() if k != "odds"}),
        json.dumps({**GOOD, "event_uid": None}),
        json.dumps({**GOOD, "extra": {"a": 1}}),
    ]
    out = msg.decode_records(_env(spark, values)).orderBy("offset").collect()
    assert [r.error for r in out] == [
        None, None, "malformed", "malformed", "malformed", "malformed", "type_mismatch", "type_mismatch",
        "missing_required", "missing_required", None,
    ]
    assert [r.tombstone for r in out][:2] == [False, True]
    assert out[0].payload.odds == -110.0 and out[0].payload.event_ts == 1759418560217
    assert out[1].payload is None and out[6].payload is None


def test_dead_letters_plus_good_rows_equal_input(spark, sf001):
    decoded = messaging.decoded_updates(spark, sf001)
    good, dead = msg.split_dead_letters(decoded, "odds.updates.public.dlq", "sanitize")
    assert good.count() + dead.count() == decoded.count()
    assert good.join(dead, ["topic", "partition", "offset", "error"], "inner").count() == 0
    keys = {h.key for r in dead.select("dlq_headers").collect() for h in r.dlq_headers}
    assert {"error", "stage", "topic", "partition", "offset"} <= keys


def test_headers_skip_missing_fields_and_keep_existing_ones(spark):
    rows = [(None, json.dumps({"league": "NBA", "game_id": "G1", "event_id": 42}).encode(), "vendor.raw.events.nba", 0, 1, None,
             [("vendor", b"feedco")]),
            (None, b"not json", "vendor.raw.events.nba", 0, 2, None, [])]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    out = msg.add_headers(df, ("league", "game_id", "event_id", "model_version")).orderBy("offset").collect()
    assert [(h.key, bytes(h.value)) for h in out[0].headers] == [
        ("vendor", b"feedco"), ("league", b"NBA"), ("game_id", b"G1"), ("event_id", b"42"),
    ]
    assert out[1].headers == []


def test_key_by_game_and_routing(spark):
    df = _env(spark, [json.dumps({"game_id": "G7"}), json.dumps({"game_id": 7}), None])
    keys = [r.key for r in msg.key_by(df).orderBy("offset").collect()]
    assert [None if k is None else bytes(k) for k in keys] == [b"G7", None, None]
    topics = spark.createDataFrame([("odds.updates.internal.nba",), ("odds.updates.internal-replay.nba",),
                                    ("odds.updates.public.dlq",), ("Odds.updates.internal.nba",), ("odds.updates.internal.a.b",)], "topic string")
    got = [r.t for r in topics.select(msg.public_topic("topic").alias("t")).collect()]
    assert got == ["odds.updates.public.nba", "odds.updates.internal-replay.nba", "odds.updates.public.dlq",
                   "Odds.updates.internal.nba", "odds.updates.internal.a.b"]


def test_strip_round_trip(spark, sf001):
    out = messaging.strip_internal_fields(spark, sf001)
    src = spark.read.parquet(f"{sf001}/odds_messages.parquet").select("topic", "partition", "offset", F.col("value").cast("string").alias("v"))
    joined = out.join(src, ["topic", "partition", "offset"]).collect()
    assert joined
    for r in joined:
        original = json.loads(r.v)
        public = json.loads(r.public_value)
        expected = {k: v for k, v in original.items() if k not in ("internal_notes", "debug_fields", "pii_temp")}
        assert public == expected and r.fields == sorted(expected)


def test_odd_numbers_and_trailing_text_are_errors(spark):
    """Made-up messages that are valid JSON up to a point."""
    good = '"event_uid": "u", "odds": 1'
    values = {
        f'{{{good}, "event_ts": 5}}': None,
        f'{{{good}, "event_ts": 5}} junk': "malformed",
        f'{{{good}, "event_ts": 5}}{{}}': "malformed",
        f'{{{good}, "event_ts": 5}},"end-of-message"': "malformed",
        f'{{{good}, "event_ts": 9223372036854775807}}': "type_mismatch",
        f'{{{good}, "event_ts": 5, "source_partition": 3000000000}}': "type_mismatch",
    }
    df = spark.createDataFrame([(v.encode(), "t", 0, 0) for v in values], "value binary, topic string, partition int, offset long")
    decoded = msg.decode_records(df)
    assert {bytes(r.value).decode(): r.error for r in decoded.collect()} == values
    assert len(msg.update_records(decoded, keep=()).collect()) == 1
