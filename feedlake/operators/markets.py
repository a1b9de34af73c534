"""Market analytics over curated updates: line history, margins and fair prices.

A *line* is ``(game_id, player_id, market)``; a null player_id (game-level
markets) is a value of its own.  First/last/latest picks are aggregates of
structs (``min``/``max``), which combine map-side; only per-line sequences
(previous price) use a window sorted within each line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.contract import LINE_KEY
from feedlake.functions.odds import implied_probability, market_pair, market_side
from feedlake.functions.time import utc_date

LINE = list(LINE_KEY)


def line_movement(updates: DataFrame) -> DataFrame:
    """Each update with the previous price of its line and the change in price and probability.

    Updates of a line are ordered by event_ts, then event_uid.
    """
    w = Window.partitionBy(*LINE).orderBy("event_ts", "event_uid")
    prev_odds = F.lag("odds").over(w)
    prev_ts = F.lag("event_ts").over(w)
    out = updates.select(
        "event_uid", *LINE, "event_ts", "odds", prev_odds.alias("prev_odds"), prev_ts.alias("prev_event_ts")
    )
    return out.withColumns(
        {
            "odds_change": F.col("odds") - F.col("prev_odds"),
            "prob_change": implied_probability("odds") - implied_probability("prev_odds"),
        }
    )


def steam_moves(movement: DataFrame, min_prob_move: float = 0.05, within_minutes: int = 10) -> DataFrame:
    """Sharp moves: |probability change| >= ``min_prob_move`` within ``within_minutes`` of the previous price."""
    gap_us = F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")
    return movement.where(
        (F.abs("prob_change") >= F.lit(min_prob_move)) & (gap_us <= F.lit(within_minutes * 60_000_000))
    )


def latest_per_line(updates: DataFrame, carry: Sequence[str] = ("odds",), order_by: Sequence[str] = ("event_ts", "event_uid")) -> DataFrame:
    """The latest update of every line (greatest ``order_by``), keeping ``carry`` columns."""
    packed = F.struct(*[F.col(c) for c in list(order_by) + [c for c in carry if c not in order_by]])
    return updates.groupBy(*LINE).agg(F.max(packed).alias("__l")).select(
        *LINE, *[F.col(f"__l.{c}").alias(c) for c in dict.fromkeys(list(order_by) + list(carry))]
    )


def market_overround(updates: DataFrame) -> DataFrame:
    """Margin per two-sided market: implied probabilities of both sides' latest prices, summed, minus one."""
    latest = latest_per_line(updates).withColumns(
        {"side": market_side("market"), "market_pair": market_pair("market"), "p": implied_probability("odds")}
    ).where(F.col("side").isNotNull())
    pairs = latest.groupBy("game_id", "player_id", "market_pair").agg(
        F.max(F.when(F.col("side") == 1, F.col("p"))).alias("p_first"),
        F.max(F.when(F.col("side") == 2, F.col("p"))).alias("p_second"),
    )
    return pairs.where(F.col("p_first").isNotNull() & F.col("p_second").isNotNull()).withColumn(
        "overround", F.col("p_first") + F.col("p_second") - F.lit(1.0)
    )


def power_exponent(p1: Column, p2: Column, iterations: int = 60) -> Column:
    """The k > 0 with ``p1^k + p2^k = 1`` for 0 < p1, p2 < 1, by Newton's method from k = 0.

    ``f(k) = p1^k + p2^k - 1`` is convex and decreasing, so Newton steps from
    the left of the root rise monotonically to it.  The iteration runs inside
    one JVM expression (``aggregate`` over a fixed sequence).
    """
    steps = F.sequence(F.lit(1), F.lit(iterations))

    def newton(k: Column, _i: Column) -> Column:
        a = F.pow(p1, k)
        b = F.pow(p2, k)
        step = (a + b - F.lit(1.0)) / (a * F.log(p1) + b * F.log(p2))
        return F.when(step.isNaN() | (F.abs(step) < F.lit(1e-17)), k).otherwise(k - step)

    return F.aggregate(steps, F.lit(0.0), newton)


def devig_power(overround: DataFrame) -> DataFrame:
    """Fair probabilities by the power method: ``fair = p^k`` with the two summing to one."""
    inside = (
        (F.col("p_first") > 0) & (F.col("p_first") < 1) & (F.col("p_second") > 0) & (F.col("p_second") < 1)
    )
    solved = overround.where(inside).withColumn("k", power_exponent(F.col("p_first"), F.col("p_second")))
    return solved.select(
        "game_id", "player_id", "market_pair", "p_first", "p_second", "k",
        F.pow("p_first", "k").alias("fair_first"), F.pow("p_second", "k").alias("fair_second"),
    )


def daily_movers(updates: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC day, the ``top`` lines whose implied probability moved most from first to last price."""
    priced = updates.withColumn("p", implied_probability("odds")).where(F.col("p").isNotNull())
    priced = priced.withColumn("dt", utc_date("event_ts"))
    packed = F.struct("event_ts", "event_uid", "odds", "p")
    per_day = priced.groupBy("dt", *LINE).agg(F.min(packed).alias("f"), F.max(packed).alias("l"))
    moves = per_day.select(
        "dt", *LINE, F.col("f.odds").alias("first_odds"), F.col("l.odds").alias("last_odds"),
        F.abs(F.col("l.p") - F.col("f.p")).alias("prob_move"),
    )
    w = Window.partitionBy("dt").orderBy(
        F.col("prob_move").desc(), F.col("game_id").asc(), F.col("player_id").asc_nulls_first(), F.col("market").asc()
    )
    ranked = moves.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("dt", F.col("rank").cast("int"), *LINE, "first_odds", "last_odds", "prob_move")


def with_schedule(updates: DataFrame, games: DataFrame) -> DataFrame:
    """Updates of known games with the game's scheduled start (inner join on exact game_id).

    The planner broadcasts the games table only when its measured size is under
    the broadcast threshold, and shuffles both sides otherwise.
    """
    return updates.join(games.select("game_id", "scheduled_start"), "game_id", "inner")


def opening_closing_lines(updates: DataFrame, games: DataFrame) -> DataFrame:
    """Opening price and closing price (last before the scheduled start) of every line."""
    u = with_schedule(updates, games)
    before = F.col("event_ts") < F.col("scheduled_start")
    packed = F.struct("event_ts", "event_uid", "odds")
    per_line = u.groupBy(*LINE).agg(
        F.min(packed).alias("o"),
        F.max(F.when(before, packed)).alias("c"),
        F.count(F.when(before, F.lit(1))).alias("updates_before_start"),
    )
    return per_line.select(
        *LINE, F.col("o.event_ts").alias("open_ts"), F.col("o.odds").alias("open_odds"),
        F.col("c.event_ts").alias("close_ts"), F.col("c.odds").alias("close_odds"), "updates_before_start",
    )


def closing_prices(updates: DataFrame, games: DataFrame, carry: Sequence[str] = ("odds", "model_version")) -> DataFrame:
    """Each line's close: its update with the greatest event_ts before the start (ties: event_uid)."""
    u = with_schedule(updates, games).where(F.col("event_ts") < F.col("scheduled_start"))
    packed = F.struct("event_ts", "event_uid", *carry)
    return u.groupBy(*LINE).agg(F.max(packed).alias("c")).select(
        *LINE, F.col("c.event_ts").alias("close_ts"), *[F.col(f"c.{c}").alias(c) for c in carry]
    )


def stale_lines(updates: DataFrame, games: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Lines whose last price before the start came more than ``max_minutes`` earlier."""
    u = with_schedule(updates, games).where(F.col("event_ts") < F.col("scheduled_start"))
    last = u.groupBy(*LINE, "scheduled_start").agg(F.max("event_ts").alias("last_update_ts"))
    gap_us = F.unix_micros("scheduled_start") - F.unix_micros("last_update_ts")
    return last.where(gap_us > F.lit(max_minutes * 60_000_000)).select(
        *LINE, "scheduled_start", "last_update_ts", F.floor(gap_us / F.lit(60_000_000)).cast("long").alias("minutes_stale")
    )


def board_as_of(updates: DataFrame, games: DataFrame, as_of: Column) -> DataFrame:
    """Current price of every line of games not yet started (and not postponed) as of ``as_of``."""
    upcoming = games.where((F.col("scheduled_start") > as_of) & (F.col("status") != F.lit("postponed"))).select("game_id")
    seen = updates.where(F.col("event_ts") <= as_of).join(upcoming, "game_id", "left_semi")
    packed = F.struct("event_ts", "ingest_ts", "event_uid", "odds")
    return seen.groupBy(*LINE).agg(F.max(packed).alias("b")).select(
        *LINE, F.col("b.event_uid").alias("event_uid"), F.col("b.event_ts").alias("event_ts"), F.col("b.odds").alias("odds")
    )


def settled_closes(updates: DataFrame, games: DataFrame, settlements: DataFrame) -> DataFrame:
    """Closing prices joined to settled results (void left out), with ``p`` and outcome ``y``.

    Settlements match on game_id, market and player_id, a null player_id
    matching null.  Lines whose close has no implied probability are left out.
    """
    closes = closing_prices(updates, games).withColumn("p", implied_probability("odds")).where(F.col("p").isNotNull())
    s = settlements.where(F.col("result").isin("win", "loss")).select(
        F.col("game_id").alias("s_game"), F.col("player_id").alias("s_player"), F.col("market").alias("s_market"),
        (F.col("result") == F.lit("win")).cast("int").alias("y"),
    )
    cond = (
        (closes["game_id"] == s["s_game"])
        & (closes["market"] == s["s_market"])
        & closes["player_id"].eqNullSafe(s["s_player"])
    )
    return closes.join(s, cond, "inner").drop("s_game", "s_player", "s_market")


def calibration(settled: DataFrame) -> DataFrame:
    """Per implied-probability decile: lines, mean probability and observed win rate."""
    bucket = F.least(F.floor(F.col("p") * F.lit(10.0)), F.lit(9)).cast("int")
    return settled.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"), F.avg("p").alias("mean_prob"), F.avg("y").cast("double").alias("win_rate")
    )


def scorecard(settled: DataFrame, by: str = "model_version") -> DataFrame:
    """Brier score, log loss, mean probability and win rate of closing prices per group."""
    p, y = F.col("p"), F.col("y").cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return settled.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg((p - y) * (p - y)).alias("brier"),
        F.avg(loss).alias("log_loss"),
        F.avg(p).alias("mean_prob"),
        F.avg(y).alias("win_rate"),
    )

