"""The key table finds every partition that holds a batch's keys, whatever wrote to Silver before."""

from __future__ import annotations

from datetime import datetime

import pytest

from feedlake.contract import RECORD_SCHEMA, SILVER_SCHEMA
from feedlake.plans import curation
from feedlake.sources import lake
from feedlake.sources.keys import SilverKeys


def _rows(spark, days, league="nba", offset=1):
    """One made-up update for each (uid, day of October)."""
    rows = [(uid, datetime(2025, 10, day), None, league, "G1", None, None, "total", 100.0, None, None, 0, offset) for uid, day in days]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _silver(df):
    return sorted((r.event_uid, r.dt) for r in df.collect())


def test_merges_find_keys_that_others_wrote(spark, scratch):
    root = f"{scratch}/silver"
    curation.merge_latest(spark, _rows(spark, [("a", 1), ("b", 2)]), root)
    # Written past the key table: a key of its own, and one that moves to another day.
    lake.overwrite_partitions(curation.with_dt(_rows(spark, [("c", 3), ("d", 3)])), root)
    after = curation.merge_latest(spark, _rows(spark, [("c", 4), ("a", 5)]), root)
    assert _silver(after) == [("a", "2025-10-05"), ("b", "2025-10-02"), ("c", "2025-10-04"), ("d", "2025-10-03")]


def test_a_merge_that_failed_is_made_up_for(spark, scratch, monkeypatch):
    root = f"{scratch}/silver"
    curation.merge_latest(spark, _rows(spark, [("a", 1), ("b", 1)]), root)
    batch = _rows(spark, [("a", 6)])
    for step in (lake, "overwrite_partitions"), (lake, "clear_folders"), (SilverKeys, "settle"):
        with monkeypatch.context() as m, pytest.raises(OSError):
            m.setattr(*step, lambda *a, **b: (_ for _ in ()).throw(OSError("lost")))
            curation.merge_latest(spark, batch, root)
    assert _silver(curation.merge_latest(spark, batch, root)) == [("a", "2025-10-06"), ("b", "2025-10-01")]


def test_only_the_batch_is_shuffled_and_only_its_partitions_are_written(spark, scratch):
    root = f"{scratch}/silver"
    lake.write_table(curation.with_dt(_rows(spark, [(f"u{i}", 1 + i % 20) for i in range(400)])), root)
    keys = SilverKeys(spark, root)
    keys.catch_up()
    batch = _rows(spark, [("u1", 2), ("u2", 3)])
    plan = keys.partitions_of(batch.select("event_uid").hint("merge"))._jdf.queryExecution().executedPlan().toString()
    join = plan[plan.index("SortMergeJoin"):]
    table_side = join[: join.index("FileScan")]
    assert "Exchange" not in table_side and "Bucketed: true" in join

    before = {(r.event_uid, r.path) for r in lake.read_partitioned(spark, root, SILVER_SCHEMA, ["event_uid", "_metadata.file_path"]).toDF("event_uid", "path").collect()}
    curation.merge_latest(spark, _rows(spark, [("u1", 2)], offset=2), root)
    after = {(r.event_uid, r.path) for r in lake.read_partitioned(spark, root, SILVER_SCHEMA, ["event_uid", "_metadata.file_path"]).toDF("event_uid", "path").collect()}
    assert {uid for uid, _ in before - after} == {f"u{i}" for i in range(400) if i % 20 == 1}
