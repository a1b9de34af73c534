"""Jobs over settled results; ``*_SQL`` constants state their results in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import markets as mk
from feedlake.operators import settlements as st
from feedlake.plans import markets
from feedlake.plans.records import curated_updates
from feedlake.session import run_dir
from feedlake.sources import tables


def settlement_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Time from a game's scheduled start to its settlements, per league."""
    return st.settlement_latency(tables.settlements(spark, root), tables.games(spark, root))


def two_sided_settlement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Two-sided markets whose two settlements contradict each other."""
    return st.contradicting_sides(tables.settlements(spark, root))


def price_calibration_map(spark: SparkSession, root: str) -> DataFrame:
    """Fair win probability of every closing price; the fitted map is saved for pricing new odds."""
    settled = mk.settled_closes(curated_updates(spark, root), tables.games(spark, root), tables.settlements(spark, root))
    model = st.fit_calibration(settled)
    model.save(f"{run_dir(spark, 'price-calibration')}/model")
    return st.calibration_map(settled, model)


def combined_bet_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How much more often two lines of a game win together than their closing prices suggest."""
    games = tables.games(spark, root)
    settled = mk.settled_closes(curated_updates(spark, root), games, st.final_settlements(tables.settlements(spark, root)))
    return st.combined_bets(settled, games)


SETTLEMENT_LATENCY_REPORT_SQL = """WITH l AS (SELECT lower(g.league) AS league, s.game_id,
    (epoch_us(s.settled_at) - epoch_us(g.scheduled_start)) / 1000000.0 AS latency
  FROM settlements s LEFT JOIN games g ON g.game_id = s.game_id),
r AS (SELECT *, count(*) OVER w AS n, row_number() OVER (w ORDER BY latency) AS rk FROM l WINDOW w AS (PARTITION BY league))
SELECT league, count(DISTINCT game_id) AS games, count(*) AS settlements, min(latency) FILTER (WHERE rk * 100 >= 50 * n) AS p50_s,
  min(latency) FILTER (WHERE rk * 100 >= 99 * n) AS p99_s, max(latency) AS max_s FROM r GROUP BY league"""

TWO_SIDED_SETTLEMENT_AUDIT_SQL = f"""WITH m AS (SELECT * REPLACE (lower(market) AS market) FROM settlements),
l AS (SELECT game_id, player_id, {markets._PAIR} AS market_pair, {markets._SIDE} AS side, result FROM m
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id, market ORDER BY settled_at DESC, settlement_id DESC) = 1),
p AS (SELECT game_id, player_id, market_pair, max(result) FILTER (WHERE side = 1) AS a, max(result) FILTER (WHERE side = 2) AS b
  FROM l WHERE side IS NOT NULL GROUP BY game_id, player_id, market_pair)
SELECT game_id, player_id, market_pair, a AS first_result, b AS second_result,
  CASE WHEN a IS NULL OR b IS NULL THEN 'missing_side' WHEN (a = 'void') <> (b = 'void') THEN 'one_side_void'
       WHEN a = b THEN 'same_result' ELSE 'unknown_result' END AS problem
FROM p WHERE a IS NULL OR b IS NULL OR a || '/' || b NOT IN ('win/loss', 'loss/win', 'void/void')"""

# The best non-decreasing fit at a point is the greatest, over all starts up to it,
# of the least average of a run from that start to the point or beyond.
PRICE_CALIBRATION_MAP_SQL = f"""{markets._SETTLED},
d AS (SELECT p, count(*) AS n, sum(y) AS w, row_number() OVER (ORDER BY p) AS i FROM s GROUP BY p),
c AS (SELECT *, sum(n) OVER (ORDER BY i) AS cn, sum(w) OVER (ORDER BY i) AS cw FROM d),
runs AS (SELECT a.i AS a, b.i AS b, (b.cw - a.cw + a.w) / (b.cn - a.cn + a.n) AS mean FROM c a JOIN c b ON a.i <= b.i),
least_runs AS (SELECT a, b, min(mean) OVER (PARTITION BY a ORDER BY b DESC) AS mean FROM runs),
f AS (SELECT b AS i, max(mean) AS p_fair FROM least_runs GROUP BY b)
SELECT s.odds, count(*) AS lines, s.p, avg(CAST(s.y AS DOUBLE)) AS win_rate, f.p_fair
FROM s JOIN d ON d.p = s.p JOIN f ON f.i = d.i GROUP BY s.odds, s.p, f.p_fair"""


_FINAL = """(SELECT * FROM settlements QUALIFY row_number() OVER (PARTITION BY game_id, player_id, market ORDER BY settled_at DESC, settlement_id DESC) = 1)"""

# Every pair of lines, one by one.
COMBINED_BET_CORRELATION_SQL = f"""{markets._SETTLED.replace("JOIN settlements st", f"JOIN {_FINAL} st")},
l AS (SELECT game_id, player_id, market, p, y, regexp_replace(market, '_[0-9]+_[0-9]+$', '') AS kind, {markets._PAIR} AS market_pair FROM s),
r AS (SELECT game_id, least(a.kind, b.kind) AS kind_1, greatest(a.kind, b.kind) AS kind_2, coalesce(a.player_id = b.player_id, false) AS same_player,
    a.y * b.y AS won, a.p * b.p AS p FROM l a JOIN l b USING (game_id)
  WHERE (a.market, coalesce(a.player_id, '')) < (b.market, coalesce(b.player_id, ''))
    AND NOT coalesce(a.player_id IS NOT DISTINCT FROM b.player_id AND a.market_pair = b.market_pair, false))
SELECT lower(g.league) AS league, kind_1, kind_2, same_player, count(*) AS pairs, avg(won) AS both_won, avg(p) AS expected, avg(won) / avg(p) AS lift
FROM r JOIN games g USING (game_id) GROUP BY ALL"""
