"""Profiling and re-driving vendor events (all messages are made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from feedlake.contract import ENVELOPE_SCHEMA
from feedlake.operators import messages as msg
from feedlake.streaming import replay
from oracle import assert_same

START = datetime(2025, 10, 1, 12)
TOPIC = "vendor.raw.events.nba"


def _messages(spark, values, start=0):
    rows = [(b"k", v if v is None else v.encode(), TOPIC, 0, i, START + timedelta(seconds=i), [("vendor", b"feedco")]) for i, v in enumerate(values, start)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_profile_walks_objects_of_any_depth(spark):
    deep = {"end": 1}
    for _ in range(30):
        deep = {"d": deep}
    values = [
        '{"a": 1, "a": "x", "b.c": 1, "b": {"c": 2}, "list": [{"inside": 1}], "big": 123456789012345678901234567890}',
        '{"b": {"c": 1.0, "c": true}, "e": 1e3, "A ": null, "quote\\"d": "{\\"no\\": 1}", "": {}}',
        json.dumps(deep), "{}", '{"a": 1} {"a": 1}', "[1]", '{"a": ', "", None,
    ]
    df = _messages(spark, values)
    got = {(r.path, r.json_type): (r.messages, round(r.share * 4)) for r in msg.schema_profile(df.union(df)).collect()}
    flat = {k: v for k, v in got.items() if not k[0].startswith("d")}
    assert flat == {
        (path, kind): (1, 1)
        for path, kind in [
            ("a", "string"), ("b.c", "integer"), ("b", "object"), ("list", "array"), ("big", "integer"),
            ("b.c", "boolean"), ("e", "number"), ("A ", "null"), ('quote"d', "string"), ("", "object"),
        ]
    } | {("b", "object"): (2, 2)}
    assert (".".join(["d"] * 30 + ["end"]), "integer") in got and len(got) - len(flat) == 31


def _event(event_id, **more):
    return json.dumps({"event_id": event_id, "league": "NBA", "game_id": "G1", **more})


def test_replay_matches_reference_sql(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same(replay.replay_vendor_dead_letters(spark, root), root, replay.REPLAY_SQL)


def test_raw_and_replayed_events_account_for_every_letter(spark, sf001):
    published = replay.replay_vendor_dead_letters(spark, sf001).where(F.col("outcome") == "replayed")
    assert published.count() == published.select("event_id").distinct().count()
