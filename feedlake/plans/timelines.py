"""Jobs over price timelines; ``*_SQL`` constants state their results in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.time import parse_timestamp
from feedlake.operators import markets as mk
from feedlake.operators import timelines as tl
from feedlake.plans import markets, messaging
from feedlake.plans.records import curated_updates
from feedlake.plans.sql_parts import CURATED, implied_sql
from feedlake.session import run_dir


def price_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Write the price history (every price of every line with its time span) as a table and read it back."""
    path = f"{run_dir(spark, 'price-history')}/intervals"
    tl.price_intervals(curated_updates(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def event_price_impact(spark: SparkSession, root: str) -> DataFrame:
    """How soon and how far prices move after vendor events, per league and event type."""
    good = messaging.decoded_vendor(spark, root).where(F.col("payload").isNotNull()).dropDuplicates(["topic", "partition", "offset"])
    occurred = F.col("payload.occurred_at")
    events = good.select(
        F.lower("payload.league").alias("league"), "payload.event_type", "payload.game_id", "payload.player_id",
        F.when(occurred.rlike(r"^\d{4}-"), parse_timestamp(occurred)).alias("occurred_at"),
    ).where(F.col("occurred_at").isNotNull())
    return tl.price_impact(tl.first_answers(events, mk.line_movement(curated_updates(spark, root))))


def arbitrage_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every span in which both sides of a market could be backed for a certain win."""
    return tl.arbitrage_spans(tl.price_intervals(curated_updates(spark, root)))


def hourly_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every line's prices as a gapless hourly series, for charts and time-series models."""
    return tl.hourly_bars(curated_updates(spark, root))


PRICE_HISTORY_INTERVALS_SQL = f"""WITH i AS (SELECT game_id, player_id, market, event_ts, odds FROM ({CURATED}) c
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id, market, event_ts ORDER BY event_uid DESC) = 1),
c AS (SELECT * FROM i QUALIFY odds IS DISTINCT FROM lag(odds) OVER (PARTITION BY game_id, player_id, market ORDER BY event_ts))
SELECT game_id, player_id, market, odds, event_ts AS valid_from,
  lead(event_ts) OVER (PARTITION BY game_id, player_id, market ORDER BY event_ts) AS valid_to FROM c"""

EVENT_PRICE_IMPACT_SQL = f"""WITH e AS (SELECT lower(p_league) AS league, p_event_type AS event_type, p_game_id AS game_id,
    p_player_id AS player_id, make_timestamp(epoch_us(TRY_CAST(p_occurred_at AS TIMESTAMPTZ))) AS t, row_number() OVER () AS id
  FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM ({messaging._VENDOR_DECODED_SQL}) v WHERE error IS NULL AND NOT tombstone) d
  WHERE TRY_CAST(p_occurred_at AS TIMESTAMPTZ) IS NOT NULL),
m AS ({markets._MOVES}),
a AS (SELECT e.id, e.league, e.event_type, (epoch_us(m.event_ts) - epoch_us(e.t)) / 1000000.0 AS r, abs(m.prob_change) AS moved
  FROM e LEFT JOIN m ON m.game_id = e.game_id AND m.player_id IS NOT DISTINCT FROM e.player_id AND m.event_ts > e.t
  QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY m.event_ts, m.event_uid) = 1),
k AS (SELECT *, count(r) OVER (PARTITION BY league, event_type) AS n,
    row_number() OVER (PARTITION BY league, event_type ORDER BY r NULLS LAST) AS rk FROM a)
SELECT league, event_type, count(*) AS events, count(r) AS answered, min(r) FILTER (WHERE rk * 100 >= 50 * n) AS p50_s,
  min(r) FILTER (WHERE rk * 100 >= 99 * n) AS p99_s, count(*) FILTER (WHERE r <= 5) / count(*) AS share_in_target,
  avg(moved) AS mean_abs_move FROM k GROUP BY league, event_type"""

# Both sides' prices are looked up at every instant at which one of them changes.
ARBITRAGE_WINDOWS_SQL = f"""WITH i AS (SELECT game_id, player_id, {markets._PAIR} AS market_pair, {markets._SIDE} AS side,
    {implied_sql('odds')} AS p, valid_from AS a, coalesce(valid_to, TIMESTAMP 'infinity') AS b FROM ({PRICE_HISTORY_INTERVALS_SQL}) x),
t AS (SELECT DISTINCT game_id, player_id, market_pair, a AS t FROM i WHERE side IS NOT NULL),
s AS (SELECT t.*, x.p + y.p AS total, lead(t) OVER (PARTITION BY t.game_id, t.player_id, t.market_pair ORDER BY t) AS until FROM t
  LEFT JOIN i x ON x.game_id = t.game_id AND x.player_id IS NOT DISTINCT FROM t.player_id AND x.market_pair = t.market_pair AND x.side = 1 AND x.a <= t AND t < x.b
  LEFT JOIN i y ON y.game_id = t.game_id AND y.player_id IS NOT DISTINCT FROM t.player_id AND y.market_pair = t.market_pair AND y.side = 2 AND y.a <= t AND t < y.b),
e AS (SELECT *, coalesce(round(total, 12) < 1, false) AS e FROM s),
g AS (SELECT *, count(*) FILTER (WHERE NOT e) OVER (PARTITION BY game_id, player_id, market_pair ORDER BY t) AS g FROM e)
SELECT game_id, player_id, market_pair, min(t) AS valid_from, arg_max_null(until, t) AS valid_to, min(total) AS least_sum
FROM g WHERE e GROUP BY game_id, player_id, market_pair, g"""

HOURLY_PRICE_BARS_SQL = f"""WITH c AS (SELECT game_id, player_id, market, event_uid, epoch_us(event_ts) AS t, epoch_us(event_ts) // 3600000000 AS h,
    {implied_sql('odds')} AS p FROM ({CURATED}) x WHERE {implied_sql('odds')} IS NOT NULL),
e AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY game_id, player_id, market, t ORDER BY event_uid DESC) = 1),
i AS (SELECT *, lead(t) OVER (PARTITION BY game_id, player_id, market ORDER BY t) AS until FROM e),
n AS (SELECT game_id, player_id, market, h, count(*) AS n FROM c GROUP BY ALL),
s AS (SELECT game_id, player_id, market, unnest(generate_series(min(h), max(h))) AS h FROM c GROUP BY game_id, player_id, market),
j AS (SELECT s.*, i.p, i.t, least(coalesce(i.until, (s.h + 1) * 3600000000), (s.h + 1) * 3600000000) - greatest(i.t, s.h * 3600000000) AS held
  FROM s JOIN i ON i.game_id = s.game_id AND i.player_id IS NOT DISTINCT FROM s.player_id AND i.market = s.market
    AND i.t < (s.h + 1) * 3600000000 AND (i.until IS NULL OR i.until >= s.h * 3600000000)),
b AS (SELECT game_id, player_id, market, h, arg_min(p, t) AS open, max(p) AS high, min(p) AS low, arg_max(p, t) AS close, sum(p * held) / sum(held) AS mean
  FROM j GROUP BY game_id, player_id, market, h)
SELECT b.game_id, b.player_id, b.market, make_timestamp(b.h * 3600000000) AS hour_start, coalesce(n.n, 0) AS updates, open, high, low, close, mean
FROM b LEFT JOIN n ON n.game_id = b.game_id AND n.player_id IS NOT DISTINCT FROM b.player_id AND n.market = b.market AND n.h = b.h"""
