"""Price timelines: the span in which each price held, and how prices answer events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.odds import implied_probability, market_pair, market_side
from feedlake.functions.time import seconds_between
from feedlake.operators.markets import LINE
from feedlake.operators.reports import exact_percentiles


def price_intervals(updates: DataFrame) -> DataFrame:
    """Each line's consecutive prices with the time span in which they held.

    Of several updates at one instant, the one with the greatest event_uid
    gives the price.  A line's last price has no ``valid_to``.
    """
    at_instant = updates.groupBy(*LINE, F.col("event_ts").alias("valid_from")).agg(F.max_by("odds", "event_uid").alias("odds"))
    line = Window.partitionBy(*LINE).orderBy("valid_from")
    changes = at_instant.withColumn("before", F.lag("odds").over(line)).where(~F.col("odds").eqNullSafe(F.col("before")))
    return changes.select(*LINE, "odds", "valid_from", F.lead("valid_from").over(line).alias("valid_to"))


def first_answers(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Each event with the first later update of its game and player, as ``answer`` (null if none).

    Events need game_id, player_id and occurred_at; updates game_id, player_id,
    event_ts, event_uid and prob_change.  Null players match each other.  Both
    are read backwards in time in one sorted pass per game and player, so no
    event meets more than one update.
    """
    extra = [c for c in events.columns if c not in ("game_id", "player_id", "occurred_at")]
    answer = F.struct("event_ts", "event_uid", "prob_change")
    asked = events.select(
        "game_id", "player_id", F.col("occurred_at").alias("at"), F.lit(None).cast("string").alias("uid"), F.struct(*extra).alias("event")
    )
    told = updates.select("game_id", "player_id", F.col("event_ts").alias("at"), F.col("event_uid").alias("uid"), answer.alias("answer"))
    # At one instant the event comes first, as only later updates answer it.
    backwards = Window.partitionBy("game_id", "player_id").orderBy(F.col("at").desc(), F.col("uid").desc_nulls_first())
    seen = F.last("answer", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = asked.unionByName(told, allowMissingColumns=True).withColumn("answer", seen)
    return both.where(F.col("event").isNotNull()).select("game_id", "player_id", F.col("at").alias("occurred_at"), "event.*", "answer")


def price_impact(answered: DataFrame, target_s: float = 5.0) -> DataFrame:
    """Per league and event type: how soon prices answered and how far they moved."""
    by = ["league", "event_type"]
    timed = answered.withColumn("reaction", seconds_between("occurred_at", "answer.event_ts"))
    totals = timed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("events"),
        F.count("reaction").alias("answered"),
        F.avg(F.coalesce(F.col("reaction") <= target_s, F.lit(False)).cast("double")).alias("share_in_target"),
        F.avg(F.abs("answer.prob_change")).alias("mean_abs_move"),
    )
    pct = exact_percentiles(timed.where(F.col("reaction").isNotNull()), by, "reaction", (50, 99))
    pct = pct.withColumnsRenamed({c: f"timed_{c}" for c in by})
    same = F.col("league").eqNullSafe(F.col("timed_league")) & F.col("event_type").eqNullSafe(F.col("timed_event_type"))
    return totals.join(pct, same, "left").select(
        *by, "events", "answered", F.col("p50").alias("p50_s"), F.col("p99").alias("p99_s"), "share_in_target", "mean_abs_move"
    )


def arbitrage_spans(intervals: DataFrame) -> DataFrame:
    """The longest spans in which backing both sides of a market would have won for certain.

    That is while the implied probabilities of both prices in force add up to less than 1.
    Rounding could hide or invent such a gap, so the odds themselves are compared: with one
    favourite the underdog must pay more than the favourite costs, and without one any odds
    above +100 do. ``intervals`` are those of ``price_intervals``.
    """
    market = ["game_id", "player_id", "market_pair"]
    price = F.struct("odds", implied_probability("odds").alias("p"))
    sides = intervals.withColumns({"market_pair": market_pair("market"), "side": market_side("market")}).where(F.col("side").isNotNull())
    changes = sides.groupBy(*market, "valid_from").agg(*[F.max(F.when(F.col("side") == n, price)).alias(name) for n, name in ((1, "a"), (2, "b"))])
    in_time = Window.partitionBy(*market).orderBy("valid_from")
    board = changes.withColumns({side: F.last(side, ignorenulls=True).over(in_time) for side in ("a", "b")} | {"until": F.lead("valid_from").over(in_time)})
    total, least, most = F.col("a.p") + F.col("b.p"), F.least("a.odds", "b.odds"), F.greatest("a.odds", "b.odds")
    certain = F.when(least < 0, least + most > 0).otherwise(most > 100)
    board = board.withColumn("total", F.when(certain, total))
    opens = F.col("total").isNotNull() & F.lag("total").over(in_time).isNull()
    spans = board.withColumn("opens", opens).withColumn("span", F.count_if("opens").over(in_time)).where(F.col("total").isNotNull())
    return spans.groupBy(*market, "span").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("until", "valid_from").alias("valid_to"), F.min("total").alias("least_sum")
    ).drop("span")


HOUR_MICROS = 3_600_000_000


def hourly_bars(updates: DataFrame) -> DataFrame:
    """A line's implied probability per hour: open, high, low, close and the mean over time, quiet hours filled.

    Of several updates at one instant, the one with the greatest event_uid takes effect, and it
    holds until the next one does. Hours are summed up on their own first, so that a busy line is
    spread over many tasks and only one row for each of its active hours is put in order.
    """
    hour = F.floor(F.unix_micros("event_ts") / HOUR_MICROS)
    priced = updates.withColumns({"p": implied_probability("odds"), "at": F.unix_micros("event_ts"), "hour": hour}).where(F.col("p").isNotNull())
    effective = priced.groupBy(*LINE, "hour", "at").agg(F.max_by("p", "event_uid").alias("p"), F.count(F.lit(1)).alias("n"))
    end = (F.col("hour") + 1) * HOUR_MICROS
    until = F.coalesce(F.lead("at").over(Window.partitionBy(*LINE, "hour").orderBy("at")), end)
    active = effective.withColumn("held", until - F.col("at")).groupBy(*LINE, "hour").agg(
        F.sum("n").alias("updates"), F.min("at").alias("first_at"), F.min_by("p", "at").alias("first"), F.max_by("p", "at").alias("close"),
        F.max("p").alias("high"), F.min("p").alias("low"), F.sum(F.col("p") * F.col("held")).alias("area"),
    )
    line = Window.partitionBy(*LINE).orderBy("hour")
    following = active.withColumns({"before": F.lag("close").over(line), "next": F.coalesce(F.lead("hour").over(line), F.col("hour") + 1)})
    hours = following.withColumn("active_hour", F.col("hour")).withColumn("hour", F.explode(F.sequence("active_hour", F.col("next") - 1)))
    waited = F.when(F.col("before").isNull(), 0).otherwise(F.col("first_at") - F.col("hour") * HOUR_MICROS)
    mean = (F.col("area") + F.coalesce("before", F.lit(0.0)) * waited) / (end - F.col("first_at") + waited)
    quiet = F.col("hour") > F.col("active_hour")
    filled = lambda value: F.when(quiet, F.col("close")).otherwise(value)
    return hours.select(
        *LINE, F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("hour_start"), F.when(quiet, 0).otherwise(F.col("updates")).alias("updates"),
        filled(F.coalesce("before", "first")).alias("open"), filled(F.greatest("before", "high")).alias("high"),
        filled(F.least("before", "low")).alias("low"), "close", filled(mean).alias("mean"),
    )
