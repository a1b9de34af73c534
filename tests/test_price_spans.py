"""Certain wins and hourly bars on a few made-up prices."""

from __future__ import annotations

from datetime import datetime, timedelta

from feedlake.operators import timelines

START = datetime(2025, 10, 1, 12)


def _updates(spark, prices):
    rows = [("G", player, market, START + timedelta(minutes=m), f"u{i}", odds) for i, (player, market, m, odds) in enumerate(prices)]
    return spark.createDataFrame(rows, "game_id string, player_id string, market string, event_ts timestamp, event_uid string, odds double")


def test_certain_wins_are_told_exactly(spark):
    prices = [
        (None, "total_over_9_5", 0, -115.0), (None, "total_under_9_5", 1, 115.0),  # adds up to exactly 1
        (None, "total_under_9_5", 2, 116.0), (None, "total_over_9_5", 3, -114.0),  # one span with two prices
        (None, "total_over_9_5", 5, 50.0), (None, "total_over_9_5", 6, 100.0),  # no probability, then a gap again
        ("P", "pts_over_1_5", 0, 100.0), ("P", "pts_under_1_5", 0, 100.0), ("P", "pts_under_1_5", 4, 100.5), ("P", "pts_under_1_5", 9, -300.0),
    ]
    spans = timelines.arbitrage_spans(timelines.price_intervals(_updates(spark, prices)))
    minutes = lambda t: None if t is None else (t - START).seconds // 60
    found = sorted((r.player_id or "", minutes(r.valid_from), minutes(r.valid_to)) for r in spans.collect())
    assert found == [("", 2, 5), ("", 6, None), ("P", 4, 9)]


def test_quiet_hours_are_filled(spark):
    bars = timelines.hourly_bars(_updates(spark, [(None, "m", 30, 100.0), (None, "m", 45, 300.0), (None, "m", 210, 100.0)])).orderBy("hour_start").collect()
    assert [(r.updates, r.open, r.high, r.low, r.close, r.mean) for r in bars] == [
        (2, 0.5, 0.5, 0.25, 0.25, 0.375), (0, 0.25, 0.25, 0.25, 0.25, 0.25), (0, 0.25, 0.25, 0.25, 0.25, 0.25), (1, 0.25, 0.5, 0.25, 0.5, 0.375),
    ]
