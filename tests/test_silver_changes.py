"""The change feed and the withdrawal of a model version keep their promises, also after a failure (all rows are made up)."""

from __future__ import annotations

from datetime import datetime

import pytest

from feedlake.contract import BRONZE_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from feedlake.plans import curation, silver_changes
from feedlake.sources import lake


def _rows(spark, rows):
    """Updates from (uid, day of October, odds, model version)."""
    return spark.createDataFrame([(uid, datetime(2025, 10, day), None, "nba", "G", None, None, "total", odds, version, None, 0, 1) for uid, day, odds, version in rows], RECORD_SCHEMA)


def _content(df):
    return sorted(tuple(r) for r in df.select("event_uid", "dt", "odds", "model_version").collect())


def _fail(*_args, **_more):
    raise OSError("lost")


def test_a_feed_carries_copies_along(spark, scratch, monkeypatch):
    silver, nan = f"{scratch}/silver", float("nan")
    before = curation.merge_latest(spark, _rows(spark, [("same", 1, nan, "v1"), ("moved", 1, 1.0, "v1"), ("newer", 5, 1.0, None), ("other", 1, 1.0, "v1")]), silver)
    copy = {r.event_uid: tuple(r) for r in before.collect()}
    batch = _rows(spark, [("same", 1, nan, "v1"), ("moved", 2, 1.0, "v2"), ("newer", 4, 2.0, None), ("new", 1, 3.0, None)])
    for step in ("overwrite_partitions", "clear_folders"):
        with monkeypatch.context() as m, pytest.raises(OSError):
            m.setattr(lake, step, _fail)
            silver_changes.merge_with_feed(spark, batch, silver, f"{scratch}/feed-1")
    feed = silver_changes.merge_with_feed(spark, batch, silver, f"{scratch}/feed-1")
    assert sorted((r.event_uid, r.change, r.old_dt, r.changed) for r in feed.collect()) == [
        ("moved", "update", "2025-10-01", ["event_ts", "model_version"]), ("new", "insert", None, None)
    ]
    copy |= {r.event_uid: tuple(r) for r in feed.select(*before.columns).collect()}
    assert sorted(map(str, copy.values())) == sorted(str(tuple(r)) for r in lake.read_silver(spark, silver).collect())
    assert silver_changes.merge_with_feed(spark, batch, silver, f"{scratch}/feed-2").isEmpty()


def test_a_withdrawn_version_is_replaced_or_removed(spark, scratch, monkeypatch):
    silver = f"{scratch}/silver"
    curation.merge_latest(spark, _rows(spark, [("a", 1, 1.0, "bad"), ("b", 1, 1.0, "bad"), ("c", 2, 1.0, "bad"), ("d", 2, 1.0, "ok"), ("e", 3, 1.0, None), ("f", 4, 1.0, "bad")]), silver)
    landed = _rows(spark, [("a", 2, 5.0, "ok"), ("a", 1, 4.0, "ok"), ("b", 1, 6.0, None), ("c", 2, 7.0, "bad"), ("d", 9, 8.0, "ok")])
    raw = {f.name: f.dataType for f in BRONZE_SCHEMA.fields if f.name in RECORD_COLUMNS}
    bronze = landed.select(*[landed[c].cast(t).alias(c) for c, t in raw.items()])
    files = lambda: [f for f in lake.read_silver(spark, silver).inputFiles() if "dt=2025-10-03" in f]
    untouched = files()
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(lake, "clear_folders", _fail)
        silver_changes.withdraw_version(spark, bronze, silver, f"{scratch}/report-1", "bad")
    silver_changes.withdraw_version(spark, bronze, silver, f"{scratch}/report-2", "bad")
    assert _content(lake.read_silver(spark, silver)) == [
        ("a", "2025-10-02", 5.0, "ok"), ("b", "2025-10-01", 6.0, None), ("d", "2025-10-02", 1.0, "ok"), ("e", "2025-10-03", 1.0, None)
    ]
    assert {r.event_uid: r.new and r.new.odds for r in spark.read.parquet(f"{scratch}/report-1").collect()} == {"a": 5.0, "b": 6.0, "c": None, "f": None}
    assert files() == untouched
    assert silver_changes.withdraw_version(spark, bronze, silver, f"{scratch}/report-3", "bad").isEmpty()
