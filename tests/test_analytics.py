"""Analytics without exact SQL: fair prices, approximate reports, sampling and models."""

from __future__ import annotations

from datetime import datetime

import math

import duckdb
from feedlake.plans import markets, reports
from feedlake.plans.sql_parts import NORMALIZED
from oracle import duck_rows
from feedlake.operators.enrich import roster_as_of


def _bisect_k(p1, p2):
    lo, hi = 1e-9, 1.0
    while p1 ** hi + p2 ** hi > 1:
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if p1 ** mid + p2 ** mid > 1:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def test_power_devig_sums_to_one_and_matches_bisection(spark, sf001):
    rows = markets.devig_power_probabilities(spark, sf001).collect()
    assert rows
    for r in rows:
        assert abs(r.fair_first + r.fair_second - 1.0) < 1e-9
        assert abs(r.k - _bisect_k(r.p_first, r.p_second)) < 1e-7
    over = {(r.game_id, r.player_id, r.market_pair) for r in markets.market_overround(spark, sf001).collect()
            if 0 < r.p_first < 1 and 0 < r.p_second < 1}
    assert over == {(r.game_id, r.player_id, r.market_pair) for r in rows}


def test_approximate_quantiles_within_one_percent_of_rank(spark, sf01):
    got = reports.latency_quantiles_approx(spark, sf01).collect()
    lat_sql = f"""SELECT league, strftime(event_ts, '%Y-%m-%d') AS dt,
        CAST(epoch_us(ingest_ts) - epoch_us(event_ts) AS DOUBLE) / 1000000.0 AS latency
        FROM ({NORMALIZED}) n WHERE ingest_ts IS NOT NULL"""
    _, rows = duck_rows(sf01, lat_sql)
    groups = {}
    for league, dt, lat in rows:
        groups.setdefault((league, dt), []).append(lat)
    assert {(r.league, r.dt) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.league, r.dt)])
        n = len(values)
        assert r.updates == n
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def test_approximate_distinct_within_five_percent(spark, sf01):
    got = reports.approx_distinct_updates(spark, sf01).collect()
    sql = f"""SELECT league, strftime(event_ts, '%Y-%m-%d') AS dt, count(*) AS n, count(DISTINCT event_uid) AS d
              FROM ({NORMALIZED}) x GROUP BY 1, 2"""
    exact = {(r[0], r[1]): r for r in duck_rows(sf01, sql)[1]}
    assert {(r.league, r.dt) for r in got} == set(exact)
    for r in got:
        e = exact[(r.league, r.dt)]
        assert r.rows == e[2] and abs(r.distinct_uids_approx - e[3]) <= 0.05 * e[3]


def test_heavy_games_report_every_heavy_and_no_light_game(spark, sf01):
    got = {r.game_id: r.est_rows for r in reports.approx_heavy_games(spark, sf01).collect()}
    con = duckdb.connect()
    counts = dict(con.execute(f"SELECT game_id, count(*) FROM read_parquet('{sf01}/bronze_updates.parquet') GROUP BY 1").fetchall())
    n = sum(counts.values())
    for g, c in counts.items():
        if c >= 0.01 * n:
            assert g in got
        if c < 0.005 * n:
            assert g not in got
    for g, est in got.items():
        assert abs(est - counts[g]) <= 0.001 * n


def test_audit_sample_is_reproducible_and_within_bounds(spark, sf01):
    a = reports.audit_sample(spark, sf01, 0.01, 7)
    b = reports.audit_sample(spark, sf01, 0.01, 7)
    rows_a = sorted(r.event_uid for r in a.collect())
    assert rows_a == sorted(r.event_uid for r in b.collect())
    assert len(rows_a) == len(set(rows_a))
    per_league = dict(a.groupBy("league").count().collect())
    from feedlake.plans.records import curated_updates

    totals = dict(curated_updates(spark, sf01).groupBy("league").count().collect())
    f = 0.01
    for league, n in totals.items():
        k = per_league.get(league, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    other = sorted(r.event_uid for r in reports.audit_sample(spark, sf01, 0.01, 8).collect())
    assert other != rows_a


def test_overlapping_roster_rows_give_one_team(spark):
    day = lambda d: datetime(2031, 1, d)
    players = spark.createDataFrame(
        [("P", "old", day(1), None), ("P", "new", day(5), day(9))], "player_id string, team_id string, valid_from timestamp, valid_to timestamp"
    )
    updates = spark.createDataFrame(
        [(str(d), "P", day(d), "new") for d in (2, 6, 9)] + [("x", "Q", day(2), "new")],
        "event_uid string, player_id string, event_ts timestamp, team_id string",
    )
    rows = roster_as_of(updates, players).collect()
    assert {r.event_uid: r.roster_team_id for r in rows} == {"2": "old", "6": "new", "9": "old", "x": None} and len(rows) == 4
