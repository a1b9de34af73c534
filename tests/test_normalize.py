"""Normalization and latest-revision rules on small rows built here, odd ones included."""

from __future__ import annotations

import random
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from feedlake.contract import RECORD_COLUMNS
from feedlake.functions.odds import implied_probability, parse_odds
from feedlake.functions.time import parse_timestamp, utc_date
from feedlake.operators import latest as lt
from feedlake.operators import normalize as nz
from feedlake.plans.records import curate_updates

def _revision(uid, event_ts, ingest_ts, odds, offset, model="m"):
    """A made-up landed update; only what decides between revisions differs."""
    return Row(event_uid=uid, event_ts=event_ts, ingest_ts=ingest_ts, league="MLB", game_id="G7", market="Hits_Over_1_5",
               odds=odds, model_version=model, source_offset=offset)


SCHEMA = ("event_uid string, event_ts string, ingest_ts string, league string, game_id string, market string, "
          "odds double, model_version string, source_offset long")


def _winners(spark, rows):
    kept = lt.keep_latest_by_uid(nz.normalize(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(kept) == len({r.event_uid for r in kept})
    return {r.event_uid: r.odds for r in kept}


def test_event_time_decides_before_ingest_time(spark):
    assert _winners(spark, [
        _revision("late-ingest", "2031-03-04T05:06:07Z", "2031-03-04T09:00:00Z", 150.0, 9),
        _revision("late-ingest", "2031-03-04T05:06:08Z", "2031-03-04T05:06:09Z", 160.0, 3),
        _revision("single", "2031-03-05T00:00:00Z", None, -250.0, 4),
    ]) == {"late-ingest": 160.0, "single": -250.0}


def test_ties_go_to_ingest_time_and_then_offset(spark):
    at = "2031-03-04T05:06:07Z"
    assert _winners(spark, [
        _revision("ingest", at, "2031-03-04T05:07:00Z", 201.0, 1),
        _revision("ingest", at, "2031-03-04T05:06:30Z", 202.0, 77),
        _revision("offset", at, at, 203.0, 41),
        _revision("offset", at, at, 204.0, 40),
        _revision("null-ingest", at, None, 205.0, 500),
        _revision("null-ingest", at, at, 206.0, 2),
    ]) == {"ingest": 201.0, "offset": 203.0, "null-ingest": 206.0}


def test_epoch_times_and_absent_columns(spark):
    columns = "event_uid string, event_ts long, league string, game_id string, market string, odds string"
    out = nz.normalize(spark.createDataFrame([("old-form", 1_900_000_000, "NHL", "G8", "Goals_Under_6", "+330")], columns))
    assert out.columns == RECORD_COLUMNS
    assert dict(out.dtypes)["source_partition"] == "int" and dict(out.dtypes)["ingest_ts"] == "timestamp"
    row = out.first()
    assert (row.event_ts, row.league, row.market, row.odds) == (datetime(2030, 3, 17, 17, 46, 40), "nhl", "goals_under_6", 330.0)
    assert row.ingest_ts is None and row.team_id is None


def test_mixed_case_league_and_iso_time(spark):
    columns = "event_uid string, event_ts string, league string, game_id string, market string, odds int"
    row = nz.normalize(spark.createDataFrame([("iso-form", "2031-12-31T23:59:59+01:00", "nHl", "G9", "X", -400)], columns)).first()
    assert (row.event_ts, row.league, row.odds) == (datetime(2031, 12, 31, 22, 59, 59), "nhl", -400.0)


def test_white_space_and_times_out_of_range(spark):
    df = spark.createDataFrame([("\t-115\n", "\tG1 \n", 9223372036854775807)], "odds string, game_id string, t long")
    row = nz.clean_labels(df, trim=["game_id"]).select(
        parse_odds("odds").alias("odds"), "game_id", parse_timestamp("t", df.schema["t"].dataType, "s").alias("t")
    ).first()
    assert tuple(row) == (-115.0, "G1", None)


def test_timestamp_rule(spark):
    texts = ["1725796800", "1725796800123", "1725796815.5", "2025-09-08T14:00:00+02:00", "2025-09-08 12:00:00",
             "junk", "12:30:00", "1e30", "2025-02-30", "2025-02-30T10:00:00Z", "", "null", "TBD", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_timestamp(F.col("t")).alias("ts")).collect()]
    assert got[:5] == [
        datetime(2024, 9, 8, 12, 0, 0), datetime(2024, 9, 8, 12, 0, 0, 123000), datetime(2024, 9, 8, 12, 0, 15, 500000),
        datetime(2025, 9, 8, 12, 0, 0), datetime(2025, 9, 8, 12, 0, 0),
    ]
    assert got[5:] == [None] * (len(texts) - 5)


def test_timestamps_and_dates_ignore_session_zone(spark):
    df = spark.createDataFrame([("2025-10-10 23:30:00",), ("2025-10-10T23:30:00Z",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = df.select(F.unix_micros(parse_timestamp(F.col("t"))).alias("us"), utc_date(parse_timestamp(F.col("t"))).alias("dt")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.us for r in rows} == {1760139000000000}
    assert {r.dt for r in rows} == {"2025-10-10"}


def test_odds_rule(spark):
    texts = ["+105", "-115.0", "-100.00 ", "n/a", "NaN", "-inf", "Infinity", "EVEN", "OFF", "", None, "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.o for r in df.select(parse_odds(F.col("t")).alias("o")).collect()]
    assert got[:3] == [105.0, -115.0, -100.0]
    assert got[3] is None and got[4] != got[4] and got[5] == float("-inf") and got[6] == float("inf")
    assert got[7:] == [None] * 5


def test_nan_odds_kept_and_null_league_kept(spark):
    df = spark.createDataFrame(
        [("a", "2025-01-01T00:00:00Z", None, None, "NaN"), ("b", "2025-01-01T00:00:00Z", None, "NBA", "n/a")],
        "event_uid string, event_ts string, ingest_ts string, league string, odds string",
    )
    out = nz.normalize(df).collect()
    assert [r.event_uid for r in out] == ["a"]


def test_ids_are_trimmed_only_on_request(spark):
    df = spark.createDataFrame([(" G1 ", "NBA", "M")], "game_id string, league string, market string")
    assert nz.clean_labels(df).first().game_id == " G1 "
    assert nz.clean_labels(df, trim=("game_id",)).first().game_id == "G1"


def test_clamp_is_half_open(spark):
    df = spark.createDataFrame([("s", "2025-10-10T00:00:00Z"), ("e", "2025-10-11T00:00:00Z"), ("m", "2025-10-10T12:00:00Z")],
                               "event_uid string, event_ts string").select("event_uid", parse_timestamp(F.col("event_ts")).alias("event_ts"))
    from feedlake.functions.time import ts_literal

    kept = {r.event_uid for r in nz.clamp_window(df, ts_literal("2025-10-10T00:00:00Z"), ts_literal("2025-10-11T00:00:00Z")).collect()}
    assert kept == {"s", "m"}


def test_dedupe_comes_before_the_clamp(spark):
    df = spark.createDataFrame(
        [("k", "2025-10-10T10:00:00Z", "1", "nba", "G", "m"), ("k", "2025-10-11T10:00:00Z", "2", "nba", "G", "m")],
        "event_uid string, event_ts string, odds string, league string, game_id string, market string",
    )
    assert curate_updates(df, "2025-10-10T00:00:00Z", "2025-10-11T00:00:00Z").count() == 0


def test_implied_probability_examples(spark):
    df = spark.createDataFrame([(-120.0,), (105.0,), (-100.0,), (100.0,), (50.0,), (float("nan"),), (float("inf"),)], "o double")
    got = [r.p for r in df.select(implied_probability("o").alias("p")).collect()]
    assert abs(got[0] - 120 / 220) < 1e-12 and abs(got[1] - 100 / 205) < 1e-12
    assert got[2] == 0.5 and got[3] == 0.5 and got[4:] == [None, None, None]


# Revisions made up for the test: uid, event second, ingest second (or None), offset (or None), odds.
revision = st.tuples(
    st.sampled_from(["u1", "u2", "u3"]),
    st.integers(0, 3),
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.integers(0, 3)),
    st.sampled_from([-110.0, 120.0, float("nan")]),
)


def _records(spark, revs):
    rows = [
        Row(event_uid=u, event_ts=datetime(2025, 1, 1, 0, 0, e), ingest_ts=None if i is None else datetime(2025, 1, 1, 0, 1, i),
            league="nba", game_id="G", team_id=None, player_id=None, market="m", odds=o, model_version=None,
            source_topic=None, source_partition=None, source_offset=off)
        for u, e, i, off, o in revs
    ]
    from feedlake.contract import RECORD_SCHEMA

    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _brute_latest(revs):
    def key(r):
        _u, e, i, off, o = r
        nan_rank = (1, 0.0) if o != o else (0, o)
        return (e, (i is not None, i or 0), (off is not None, off or 0), nan_rank)

    best = {}
    for r in revs:
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    return {u: key(r) for u, r in best.items()}


@settings(max_examples=15, deadline=None)
@given(st.lists(revision, min_size=1, max_size=12))
def test_keep_latest_matches_brute_force_ignores_order_and_is_idempotent(spark, revs):
    shuffled = list(revs)
    random.Random(1).shuffle(shuffled)
    a = lt.keep_latest_by_uid(_records(spark, revs))
    b = lt.keep_latest_by_uid(_records(spark, shuffled))
    rows_a = sorted(tuple(r) for r in a.collect())
    rows_b = sorted(tuple(r) for r in b.collect())
    assert repr(rows_a) == repr(rows_b)
    again = sorted(tuple(r) for r in lt.keep_latest_by_uid(a).collect())
    assert repr(again) == repr(rows_a)
    expected = _brute_latest(revs)
    assert {r.event_uid for r in a.collect()} == set(expected)
    for r in a.collect():
        e, i, off, nan_rank = expected[r.event_uid]
        assert r.event_ts.second == e and (r.ingest_ts is not None) == i[0] and (r.source_offset is not None) == off[0]


def test_business_key_groups_nulls_together(spark):
    revs = [("a", 1, 1, 1, 1.0), ("b", 2, 1, 1, 2.0)]
    df = _records(spark, revs)
    out = lt.keep_latest_by_business_key(df).collect()
    assert len(out) == 1 and out[0].event_uid == "b"
