"""Lake behaviour: windows, partition pruning, merges, rebuilds, compaction and SQL tables.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from feedlake.contract import BRONZE_SCHEMA, RECORD_SCHEMA, SILVER_COLUMNS
from feedlake.plans import curation
from feedlake.plans.analyst import silver_partition_summary
from feedlake.sources import fs, lake
from feedlake.operators import normalize as nz
from feedlake.sources.windows import resolve_window

NOW = "2024-01-10T14:10:00Z"


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_window_specs():
    assert resolve_window("hour-1", NOW) == (utc(2024, 1, 10, 13), utc(2024, 1, 10, 14))
    assert resolve_window("day-1", NOW) == (utc(2024, 1, 9), utc(2024, 1, 10))
    start, end = resolve_window("hour-0", NOW)
    assert start == end
    assert resolve_window("2024-01-10T12:30:00", NOW) == (utc(2024, 1, 10, 12, 30), utc(2024, 1, 10, 14, 10))
    with pytest.raises(ValueError):
        resolve_window("yesterday", NOW)


def _raw(uid, event_ts, odds, league, landed, game="G1"):
    dt, hour = landed
    return (uid, event_ts, None, league, game, None, None, "m_over_1_5", odds, None, None, None, None,
            datetime.fromisoformat(f"{dt}T{hour}:30:00"), dt, hour)


def _bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_scan_window_prunes_landing_partitions(spark, scratch):
    rows = [_raw(f"u{h}", f"2024-01-10T{h:02d}:05:00Z", "-110", lg, ("2024-01-10", f"{h:02d}")) for h in range(10, 16) for lg in ("NBA", "nfl")]
    root = f"{scratch}/bronze"
    _bronze(spark, rows).write.partitionBy("league", "dt", "hour").parquet(root)
    bronze = lake.read_bronze(spark, root)
    got = lake.scan_window(bronze, "hour-1", NOW)
    assert sorted({(r.dt, r.hour) for r in got.collect()}) == [("2024-01-10", "13")]
    assert {r.league for r in got.collect()} == {"NBA", "nfl"}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dt" in plan.split("PartitionFilters")[1][:400]
    three = lake.scan_window(bronze, "2024-01-10T12:30:00Z", NOW)
    assert sorted({r.hour for r in three.collect()}) == ["12", "13", "14"]
    assert lake.scan_window(bronze, "hour-0", NOW).count() == 0


def _silver_rows(spark, rows):
    df = spark.createDataFrame(rows, "event_uid string, event_ts timestamp, league string, odds double")
    from feedlake.operators.normalize import fill_missing

    return fill_missing(df, RECORD_SCHEMA).select(*[f.name for f in RECORD_SCHEMA.fields])


def test_hourly_runs_keep_every_hour_and_reruns_change_nothing(spark, scratch):
    rows = [
        _raw("a", "2024-01-10T12:05:00Z", "-110", "NBA", ("2024-01-10", "12")),
        _raw("b", "2024-01-10T13:05:00Z", "+120", "NBA", ("2024-01-10", "13")),
        _raw("c", "2024-01-10T13:06:00Z", "+130", "mlb", ("2024-01-10", "13")),
    ]
    bronze = _bronze(spark, rows)
    silver = f"{scratch}/silver"
    curation.curate_hourly(spark, bronze, silver, "hour-1", "2024-01-10T13:10:00Z")
    first = sorted(r.event_uid for r in lake.read_silver(spark, silver).collect())
    assert first == ["a"]
    curation.curate_hourly(spark, bronze, silver, "hour-1", "2024-01-10T14:10:00Z")
    once = sorted(tuple(r) for r in lake.read_silver(spark, silver).collect())
    assert [r[0] for r in once] == ["a", "b", "c"]
    curation.curate_hourly(spark, bronze, silver, "hour-1", "2024-01-10T14:10:00Z")
    assert sorted(tuple(r) for r in lake.read_silver(spark, silver).collect()) == once
    curation.curate_hourly(spark, bronze, silver, "hour-0", "2024-01-10T14:10:00Z")
    assert sorted(tuple(r) for r in lake.read_silver(spark, silver).collect()) == once


def test_merge_moves_keys_without_stale_rows_and_removes_empty_partitions(spark, scratch):
    silver = f"{scratch}/silver"
    prior = _silver_rows(spark, [("k", datetime(2024, 1, 9, 10), "nba", -110.0), ("z", datetime(2024, 1, 8, 10), "nba", 150.0)])
    lake.write_table(prior.withColumn("dt", F.date_format("event_ts", "yyyy-MM-dd")), silver)
    late = _silver_rows(spark, [("k", datetime(2024, 1, 10, 9), "nba", -120.0)])
    out = curation.merge_latest(spark, late, silver)
    got = {r.event_uid: (r.dt, r.odds) for r in out.collect()}
    assert got == {"k": ("2024-01-10", -120.0), "z": ("2024-01-08", 150.0)}
    assert spark.read.parquet(f"{silver}/league=nba/dt=2024-01-09").count() == 0
    older = _silver_rows(spark, [("k", datetime(2024, 1, 9, 10), "nba", -105.0)])
    out2 = curation.merge_latest(spark, older, silver)
    assert {r.event_uid: (r.dt, r.odds) for r in out2.collect()} == got


def test_merge_in_parts_equals_merge_at_once(spark, scratch):
    batch_rows = [(f"u{i % 5}", datetime(2024, 1, 10 + i % 3, i), "nba" if i % 2 else "mlb", float(100 + i)) for i in range(12)]
    batch = _silver_rows(spark, batch_rows)
    a, b = f"{scratch}/a", f"{scratch}/b"
    curation.merge_latest(spark, batch, a)
    for part in (batch_rows[:4], batch_rows[4:9], batch_rows[9:]):
        curation.merge_latest(spark, _silver_rows(spark, part), b)
    rows_a = sorted(tuple(r) for r in lake.read_silver(spark, a).collect())
    rows_b = sorted(tuple(r) for r in lake.read_silver(spark, b).collect())
    assert rows_a == rows_b and len(rows_a) == 5


def test_day_rebuild_replaces_only_batch_partitions_and_empty_batch_writes_nothing(spark, scratch):
    silver = f"{scratch}/silver"
    prior = _silver_rows(spark, [("old", datetime(2024, 1, 9, 10), "nba", -110.0), ("keep", datetime(2024, 1, 9, 10), "mlb", 101.0)])
    lake.write_table(prior.withColumn("dt", F.lit("2024-01-09")), silver)
    bronze = _bronze(spark, [_raw("new", "2024-01-09T11:00:00Z", "-150", "NBA", ("2024-01-09", "11"))])
    out = curation.curate_day_rebuild(spark, bronze, silver, "day-1", "2024-01-10T01:10:00Z")
    assert sorted(r.event_uid for r in out.collect()) == ["keep", "new"]
    before = sorted(tuple(r) for r in out.collect())
    curation.curate_day_rebuild(spark, bronze, silver, "day-1", "2024-01-12T01:10:00Z")
    assert sorted(tuple(r) for r in lake.read_silver(spark, silver).collect()) == before


def test_compaction_keeps_rows_and_lowers_file_count(spark, scratch):
    silver = f"{scratch}/silver"
    rows = [(f"u{i}", datetime(2024, 1, 1 + i % 3, i % 24), "nba" if i % 2 else "mlb", float(i)) for i in range(60)]
    df = _silver_rows(spark, rows)
    df.withColumn("dt", F.date_format("event_ts", "yyyy-MM-dd")).repartition(6).write.partitionBy("league", "dt").parquet(silver)
    before_files = fs.count_files(spark, silver)
    before = sorted(tuple(r) for r in lake.read_silver(spark, silver).collect())
    lake.compact_table(spark, silver, f"{scratch}/staging")
    after_files = fs.count_files(spark, silver)
    assert sorted(tuple(r) for r in lake.read_silver(spark, silver).collect()) == before
    assert after_files <= before_files and after_files == 6


def test_registered_table_sees_later_partitions(spark, scratch):
    silver = f"{scratch}/silver"
    lake.write_table(_silver_rows(spark, [("a", datetime(2024, 1, 9, 10), "nba", 1.0)]).withColumn("dt", F.lit("2024-01-09")), silver)
    lake.register_table(spark, "silver_t", silver)
    assert sorted(spark.table("silver_t").columns) == sorted(SILVER_COLUMNS)
    assert spark.table("silver_t").count() == 1
    lake.overwrite_partitions(_silver_rows(spark, [("b", datetime(2024, 1, 10, 10), "mlb", 2.0)]).withColumn("dt", F.lit("2024-01-10")), silver)
    lake.refresh_table(spark, "silver_t")
    summary = {(r.league, r.dt): r.rows for r in silver_partition_summary(spark, "silver_t").collect()}
    assert summary == {("nba", "2024-01-09"): 1, ("mlb", "2024-01-10"): 1}
    assert os.path.isdir(silver)


def test_merge_moves_a_key_out_of_any_partition(spark, scratch):
    """A null league and one with a reserved sign are stored under escaped folder names."""
    columns = "event_uid string, event_ts timestamp, league string, game_id string, odds double"

    def batch(league, day):
        rows = [("moving", datetime(2031, 1, day), league, "G1", 100.0 + day)]
        return nz.fill_missing(spark.createDataFrame(rows, columns))

    root = f"{scratch}/silver"
    for day, league in enumerate([None, "nba:cup", "nba", None], start=1):
        rows = curation.merge_latest(spark, batch(league, day), root).collect()
        assert [(r.league, r.odds) for r in rows] == [(league, 100.0 + day)]


def test_compaction_leaves_compact_partitions_alone(spark, scratch):
    rows = spark.range(40).selectExpr("id", "concat('l ', id % 2, '%') AS league", "concat('d', id % 4) AS dt")
    root, columns = f"{scratch}/t", ["league", "dt"]
    rows.repartition(1).write.partitionBy(*columns).parquet(root)
    rows.where("id % 4 = 1").repartition(3, "id").write.partitionBy(*columns).mode("append").parquet(root)
    files = lambda: {r[0] for r in spark.read.parquet(root).select("_metadata.file_path").distinct().collect()}
    before = files()
    after = lake.compact_table(spark, root, f"{scratch}/s1", rows.schema, columns)
    assert sorted(r.id for r in after.collect()) == sorted([*range(40), *range(1, 40, 4)])
    assert len(files()) == 4 and len(files() & before) == 3
    compacted = files()
    lake.compact_table(spark, root, f"{scratch}/s2", rows.schema, columns)
    assert files() == compacted


def test_registering_keeps_tables_that_own_their_files(spark, scratch):
    spark.range(3).write.mode("overwrite").saveAsTable("owned_rows")
    with pytest.raises(ValueError, match="owns its files"):
        lake.register_table(spark, "owned_rows", scratch)
    assert spark.table("owned_rows").count() == 3
    spark.sql("DROP TABLE owned_rows")
