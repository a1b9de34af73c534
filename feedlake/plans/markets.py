"""Market and reference-data jobs over the curated updates.

The curated updates are the latest revision of every landed update.  Each job
takes ``(spark, root)``; ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.odds import implied_probability
from feedlake.functions.time import ts_literal, utc_date
from feedlake.operators import enrich as en
from feedlake.operators import markets as mk
from feedlake.plans.records import curated_updates
from feedlake.plans.sql_parts import CURATED, implied_sql
from feedlake.sources import tables


def implied_probability_job(spark: SparkSession, root: str) -> DataFrame:
    """Each curated update's American odds as an implied win probability."""
    return curated_updates(spark, root).select("event_uid", "odds", implied_probability("odds").alias("implied_prob"))


def line_movement(spark: SparkSession, root: str) -> DataFrame:
    """Every curated update with its line's previous price and the change."""
    return mk.line_movement(curated_updates(spark, root)).select(
        "event_uid", "game_id", "player_id", "market", "event_ts", "odds", "prev_odds", "odds_change", "prob_change"
    )


def steam_moves(spark: SparkSession, root: str) -> DataFrame:
    """Updates whose implied probability jumped five points or more within ten minutes."""
    return mk.steam_moves(mk.line_movement(curated_updates(spark, root))).select(
        "event_uid", "game_id", "player_id", "market", "event_ts", "prev_odds", "odds", "prob_change"
    )


def market_overround(spark: SparkSession, root: str) -> DataFrame:
    """Bookmaker margin of every two-sided market from both sides' latest prices."""
    return mk.market_overround(curated_updates(spark, root))


def devig_power_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Fair two-sided probabilities with the margin removed by the power method."""
    return mk.devig_power(mk.market_overround(curated_updates(spark, root)))


def biggest_movers(spark: SparkSession, root: str) -> DataFrame:
    """Top ten lines per day by implied-probability move from first to last price."""
    return mk.daily_movers(curated_updates(spark, root), 10)


def stale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose last pre-game price came more than an hour before the start."""
    return mk.stale_lines(curated_updates(spark, root), tables.games(spark, root))


def opening_closing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Opening and closing price of every line of a known game."""
    return mk.opening_closing_lines(curated_updates(spark, root), tables.games(spark, root))


def point_in_time_board(spark: SparkSession, root: str, as_of: str = "2025-10-21T22:00:00Z") -> DataFrame:
    """Latest price of every line of games not yet started as of ``as_of``."""
    return mk.board_as_of(curated_updates(spark, root), tables.games(spark, root), ts_literal(as_of))


def enrich_with_reference(spark: SparkSession, root: str) -> DataFrame:
    """Curated updates with game and team attributes; the row count is unchanged."""
    return en.enrich(curated_updates(spark, root), tables.games(spark, root), tables.teams(spark, root))


def read_reference_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per game with both team names."""
    return en.game_sheet(tables.games(spark, root), tables.teams(spark, root))


def roster_asof_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Player updates with the player's roster team at event time and whether it agrees."""
    return en.roster_as_of(curated_updates(spark, root), tables.players(spark, root))


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Curated updates with unknown game, team or player ids, per league."""
    return en.orphans(
        curated_updates(spark, root), tables.games(spark, root), tables.teams(spark, root), tables.players(spark, root)
    )


def _settled(spark: SparkSession, root: str) -> DataFrame:
    return mk.settled_closes(curated_updates(spark, root), tables.games(spark, root), tables.settlements(spark, root))


def closing_line_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How often the priced outcome happened, per implied-probability decile of closing prices."""
    return mk.calibration(_settled(spark, root))


def model_version_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Brier score and log loss of closing prices per pricing model version."""
    return mk.scorecard(_settled(spark, root))


def top_games_by_updates(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten games with the most curated updates and their share of all updates."""
    cur = curated_updates(spark, root)
    per_league = cur.groupBy("game_id", "league").agg(F.count(F.lit(1)).alias("n"))
    per_game = per_league.groupBy("game_id").agg(
        F.sum("n").alias("updates"), F.min(F.struct((-F.col("n")).alias("neg"), F.col("league"))).alias("m")
    )
    # Summed from the per-game counts, so the subquery reuses their shuffle.
    total = per_game.select(F.sum("updates")).scalar()
    best = per_game.orderBy(F.col("updates").desc(), F.col("game_id").asc()).limit(top)
    w = Window.orderBy(F.col("updates").desc(), F.col("game_id").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "game_id",
        F.col("m.league").alias("league"),
        "updates",
        (F.col("updates") / total).alias("share"),
    )


def model_version_rollout(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's curated updates priced by each model version."""
    per = curated_updates(spark, root).groupBy(utc_date("event_ts").alias("dt"), "model_version").agg(
        F.count(F.lit(1)).alias("updates")
    )
    return per.withColumn("share", F.col("updates") / F.sum("updates").over(Window.partitionBy("dt")))


# Reference SQL (DuckDB) ------------------------------------------------------

_P = implied_sql("odds")
_GAMES = "SELECT * REPLACE (make_timestamp(epoch_us(scheduled_start)) AS scheduled_start) FROM games"

IMPLIED_PROBABILITY_SQL = f"SELECT event_uid, odds, {_P} AS implied_prob FROM ({CURATED}) c"

_MOVES = f"""SELECT *, odds - prev_odds AS odds_change, {_P} - {implied_sql('prev_odds')} AS prob_change FROM (
  SELECT *, lag(odds) OVER w AS prev_odds, lag(event_ts) OVER w AS prev_ts FROM ({CURATED}) c
  WINDOW w AS (PARTITION BY game_id, player_id, market ORDER BY event_ts, event_uid)) m"""

LINE_MOVEMENT_SQL = f"""SELECT event_uid, game_id, player_id, market, event_ts, odds, prev_odds, odds_change, prob_change
FROM ({_MOVES}) x"""

STEAM_MOVES_SQL = f"""SELECT event_uid, game_id, player_id, market, event_ts, prev_odds, odds, prob_change FROM ({_MOVES}) x
WHERE abs(prob_change) >= 0.05 AND epoch_us(event_ts) - epoch_us(prev_ts) <= 600000000"""

_SIDE = """CASE WHEN contains(market, '_over_') THEN 1 WHEN contains(market, '_under_') THEN 2
  WHEN contains(market, '_cover_') THEN 1 WHEN contains(market, '_fail_') THEN 2 END"""
_PAIR = """CASE WHEN contains(market, '_over_') THEN replace(market, '_over_', '_*_')
  WHEN contains(market, '_under_') THEN replace(market, '_under_', '_*_')
  WHEN contains(market, '_cover_') THEN replace(market, '_cover_', '_*_')
  WHEN contains(market, '_fail_') THEN replace(market, '_fail_', '_*_') END"""

MARKET_OVERROUND_SQL = f"""WITH l AS (SELECT game_id, player_id, market, odds FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id, market ORDER BY event_ts DESC, event_uid DESC) AS rn
    FROM ({CURATED}) c) r WHERE rn = 1),
s AS (SELECT game_id, player_id, {_PAIR} AS market_pair, {_SIDE} AS side, {_P} AS p FROM l),
g AS (SELECT game_id, player_id, market_pair, max(p) FILTER (WHERE side = 1) AS p_first,
         max(p) FILTER (WHERE side = 2) AS p_second FROM s WHERE side IS NOT NULL GROUP BY game_id, player_id, market_pair)
SELECT *, p_first + p_second - 1 AS overround FROM g WHERE p_first IS NOT NULL AND p_second IS NOT NULL"""

BIGGEST_MOVERS_SQL = f"""WITH c AS (SELECT *, {_P} AS p, strftime(event_ts, '%Y-%m-%d') AS dt FROM ({CURATED}) x WHERE {_P} IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY dt, game_id, player_id, market ORDER BY event_ts, event_uid) AS a,
         row_number() OVER (PARTITION BY dt, game_id, player_id, market ORDER BY event_ts DESC, event_uid DESC) AS b FROM c),
m AS (SELECT dt, game_id, player_id, market, max(odds) FILTER (WHERE a = 1) AS first_odds, max(p) FILTER (WHERE a = 1) AS pf,
         max(odds) FILTER (WHERE b = 1) AS last_odds, max(p) FILTER (WHERE b = 1) AS pl FROM r GROUP BY dt, game_id, player_id, market),
k AS (SELECT *, abs(pl - pf) AS prob_move,
         row_number() OVER (PARTITION BY dt ORDER BY abs(pl - pf) DESC, game_id, player_id NULLS FIRST, market) AS rk FROM m)
SELECT dt, CAST(rk AS INTEGER) AS rank, game_id, player_id, market, first_odds, last_odds, prob_move FROM k WHERE rk <= 10"""

STALE_LINES_SQL = f"""WITH u AS (SELECT c.*, g.scheduled_start FROM ({CURATED}) c JOIN ({_GAMES}) g USING (game_id)
           WHERE c.event_ts < g.scheduled_start),
l AS (SELECT game_id, player_id, market, scheduled_start, max(event_ts) AS last_update_ts FROM u
      GROUP BY game_id, player_id, market, scheduled_start)
SELECT *, CAST(floor((epoch_us(scheduled_start) - epoch_us(last_update_ts)) / 60000000) AS BIGINT) AS minutes_stale
FROM l WHERE epoch_us(scheduled_start) - epoch_us(last_update_ts) > 3600000000"""

OPENING_CLOSING_LINES_SQL = f"""WITH u AS (SELECT c.*, g.scheduled_start FROM ({CURATED}) c JOIN ({_GAMES}) g USING (game_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id, player_id, market ORDER BY event_ts, event_uid) AS a,
         row_number() OVER (PARTITION BY game_id, player_id, market, event_ts < scheduled_start
                            ORDER BY event_ts DESC, event_uid DESC) AS b FROM u)
SELECT game_id, player_id, market, max(event_ts) FILTER (WHERE a = 1) AS open_ts, max(odds) FILTER (WHERE a = 1) AS open_odds,
  max(event_ts) FILTER (WHERE b = 1 AND event_ts < scheduled_start) AS close_ts,
  max(odds) FILTER (WHERE b = 1 AND event_ts < scheduled_start) AS close_odds,
  count(*) FILTER (WHERE event_ts < scheduled_start) AS updates_before_start
FROM r GROUP BY game_id, player_id, market"""

POINT_IN_TIME_BOARD_SQL = f"""WITH up AS (SELECT game_id FROM ({_GAMES}) g
           WHERE scheduled_start > TIMESTAMP '2025-10-21 22:00:00' AND status <> 'postponed'),
s AS (SELECT * FROM ({CURATED}) c WHERE event_ts <= TIMESTAMP '2025-10-21 22:00:00' AND game_id IN (SELECT game_id FROM up)),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id, player_id, market
         ORDER BY event_ts DESC, ingest_ts DESC NULLS LAST, event_uid DESC) AS rn FROM s)
SELECT game_id, player_id, market, event_uid, event_ts, odds FROM r WHERE rn = 1"""

ENRICH_WITH_REFERENCE_SQL = f"""SELECT c.*, g.home_team_id, g.away_team_id, g.scheduled_start, g.status AS game_status,
  t.city AS team_city, t.name AS team_name
FROM ({CURATED}) c LEFT JOIN ({_GAMES}) g ON g.game_id = c.game_id LEFT JOIN teams t ON t.team_id = c.team_id"""

READ_REFERENCE_TABLES_SQL = f"""SELECT g.game_id, g.league, g.scheduled_start, g.status,
  h.city || ' ' || h.name AS home_team, a.city || ' ' || a.name AS away_team, g.venue
FROM ({_GAMES}) g LEFT JOIN teams h ON h.team_id = g.home_team_id LEFT JOIN teams a ON a.team_id = g.away_team_id"""

ROSTER_ASOF_ENRICH_SQL = f"""WITH p AS (SELECT DISTINCT player_id, team_id, make_timestamp(epoch_us(valid_from)) AS valid_from,
    make_timestamp(epoch_us(valid_to)) AS valid_to FROM players)
SELECT c.event_uid, c.player_id, c.event_ts, c.team_id, p.team_id AS roster_team_id, p.team_id = c.team_id AS team_matches
FROM ({CURATED}) c LEFT JOIN p ON p.player_id = c.player_id AND p.valid_from <= c.event_ts
  AND (p.valid_to IS NULL OR c.event_ts < p.valid_to)
WHERE c.player_id IS NOT NULL"""

ORPHAN_REFERENCE_REPORT_SQL = f"""WITH c AS ({CURATED})
SELECT 'game' AS kind, league, count(*) AS updates, count(DISTINCT game_id) AS distinct_ids FROM c
  WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games) GROUP BY league
UNION ALL
SELECT 'team', league, count(*), count(DISTINCT team_id) FROM c
  WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams) GROUP BY league
UNION ALL
SELECT 'player', league, count(*), count(DISTINCT player_id) FROM c
  WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players) GROUP BY league"""

_SETTLED = f"""WITH u AS (SELECT c.*, g.scheduled_start FROM ({CURATED}) c JOIN ({_GAMES}) g USING (game_id)
           WHERE c.event_ts < g.scheduled_start),
cl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, player_id, market
         ORDER BY event_ts DESC, event_uid DESC) AS rn FROM u) r WHERE rn = 1),
s AS (SELECT cl.*, {_P} AS p, CASE WHEN st.result = 'win' THEN 1 ELSE 0 END AS y FROM cl
      JOIN settlements st ON st.game_id = cl.game_id AND st.market = cl.market AND st.player_id IS NOT DISTINCT FROM cl.player_id
      WHERE st.result IN ('win', 'loss') AND {_P} IS NOT NULL)"""

CLOSING_LINE_CALIBRATION_SQL = f"""{_SETTLED}
SELECT CAST(least(floor(p * 10), 9) AS INTEGER) AS bucket, count(*) AS lines, avg(p) AS mean_prob,
  avg(CAST(y AS DOUBLE)) AS win_rate FROM s GROUP BY 1"""

MODEL_VERSION_SCORECARD_SQL = f"""{_SETTLED}
SELECT model_version, count(*) AS lines, avg((p - y) * (p - y)) AS brier,
  avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss, avg(p) AS mean_prob, avg(CAST(y AS DOUBLE)) AS win_rate
FROM s GROUP BY model_version"""

TOP_GAMES_BY_UPDATES_SQL = f"""WITH c AS ({CURATED}),
gl AS (SELECT game_id, league, count(*) AS n FROM c GROUP BY game_id, league),
g AS (SELECT game_id, sum(n) AS updates, arg_min(league, (-n, league)) AS league FROM gl GROUP BY game_id),
r AS (SELECT *, row_number() OVER (ORDER BY updates DESC, game_id) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS rank, game_id, league, CAST(updates AS BIGINT) AS updates,
  updates / (SELECT count(*) FROM c) AS share FROM r WHERE rk <= 10"""

MODEL_VERSION_ROLLOUT_SQL = f"""WITH d AS (SELECT strftime(event_ts, '%Y-%m-%d') AS dt, model_version, count(*) AS updates
  FROM ({CURATED}) c GROUP BY 1, 2)
SELECT dt, model_version, updates, updates / sum(updates) OVER (PARTITION BY dt) AS share FROM d"""
