"""Settled results: how late they come, whether they agree, and what they say about prices."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.odds import market_pair, market_side
from feedlake.functions.time import seconds_between
from feedlake.operators.reports import exact_percentiles


def settlement_latency(settlements: DataFrame, games: DataFrame) -> DataFrame:
    """Seconds from scheduled start to settlement per league; unknown games form a group with a null league.

    Rows are counted per game first, so a game with many settlements reaches
    the league's totals as one row.
    """
    known = games.select("game_id", F.lower("league").alias("league"), "scheduled_start")
    rows = settlements.join(known, "game_id", "left").withColumn("latency", seconds_between("scheduled_start", "settled_at"))
    per_game = rows.groupBy("league", "game_id").agg(F.count(F.lit(1)).alias("n"), F.max("latency").alias("longest"))
    totals = per_game.groupBy("league").agg(
        F.count("game_id").alias("games"), F.sum("n").alias("settlements"), F.max("longest").alias("max_s")
    )
    timed = rows.where(F.col("latency").isNotNull())
    pct = exact_percentiles(timed, ["league"], "latency", (50, 99)).withColumnRenamed("league", "timed_league")
    return totals.join(pct, F.col("league").eqNullSafe(F.col("timed_league")), "left").select(
        "league", "games", "settlements", F.col("p50").alias("p50_s"), F.col("p99").alias("p99_s"), "max_s"
    )


def contradicting_sides(settlements: DataFrame) -> DataFrame:
    """Two-sided markets whose latest settlements are neither a win and a loss nor both void."""
    market = F.lower("market")
    latest = settlements.groupBy("game_id", "player_id", market.alias("market")).agg(
        F.max(F.struct("settled_at", "settlement_id", "result")).alias("s")
    )
    sided = latest.withColumns({"side": market_side("market"), "market_pair": market_pair("market")})
    pairs = sided.where(F.col("side").isNotNull()).groupBy("game_id", "player_id", "market_pair").agg(
        F.max(F.when(F.col("side") == 1, F.col("s.result"))).alias("first_result"),
        F.max(F.when(F.col("side") == 2, F.col("s.result"))).alias("second_result"),
    )
    first, second = F.col("first_result"), F.col("second_result")
    void = F.lit("void")
    sound = ((first == "win") & (second == "loss")) | ((first == "loss") & (second == "win")) | ((first == void) & (second == void))
    problem = (
        F.when(first.isNull() | second.isNull(), "missing_side")
        .when((first == void) != (second == void), "one_side_void")
        .when(first == second, "same_result")
        .otherwise("unknown_result")
    )
    return pairs.where(~F.coalesce(sound, F.lit(False))).withColumn("problem", problem)


def final_settlements(settlements: DataFrame) -> DataFrame:
    """The settlement that counts for each line: the one settled last, then that with the greatest id."""
    last = F.max(F.struct("settled_at", "settlement_id", "result")).alias("last")
    return settlements.groupBy("game_id", "player_id", "market").agg(last).select("game_id", "player_id", "market", "last.result")


#: What a group of lines adds up to, in SQL: lines, wins, probabilities, and squared probabilities.
_SUMS = {"n": "count(1)", "won": "sum(y)", "p": "sum(p)", "pp": "sum(p * p)"}


def _pairs_of_kinds(groups: DataFrame, within: list[str]) -> DataFrame:
    """All pairs of lines within each group, added up by the kinds of both lines.

    ``groups`` has one row of sums for each group and kind. The pairs of two kinds follow
    from the products of their sums, so no pair of lines is ever formed.
    """
    kinds = groups.groupBy(*within).agg(F.collect_list(F.struct("kind", *_SUMS)).alias("kinds"))
    one = kinds.select(*within, "kinds", F.explode("kinds").alias("a"))
    both = one.select(*within, "a", F.explode(F.filter("kinds", lambda b: b["kind"] >= F.col("a.kind"))).alias("b"))

    def total(name: str, squares: str) -> Column:
        product = F.col(f"a.{name}") * F.col(f"b.{name}")
        return F.when(F.col("a.kind") == F.col("b.kind"), (product - F.col(f"a.{squares}")) / 2).otherwise(product)

    return both.select(
        *within, F.col("a.kind").alias("kind_1"), F.col("b.kind").alias("kind_2"),
        total("n", "n").alias("pairs"), total("won", "won").alias("both_won"), total("p", "pp").alias("expected"),
    )


def combined_bets(settled: DataFrame, games: DataFrame) -> DataFrame:
    """How often two lines of a game both won, against what their prices promise, by league and kinds of market.

    ``settled`` has one row for each line with its closing probability ``p`` and outcome ``y``.
    The kind is the market without its threshold. The two sides of one market are no pair.
    Pairs of a player's own lines stand apart from all others.
    """
    sums = [F.expr(total).alias(name) for name, total in _SUMS.items()]
    lines = settled.withColumns({"kind": F.regexp_replace("market", r"_[0-9]+_[0-9]+\z", ""), "market_pair": market_pair("market")})
    by_player = lines.groupBy("game_id", "player_id", "kind").agg(*sums)
    by_game = by_player.groupBy("game_id", "kind").agg(*[F.sum(name).alias(name) for name in _SUMS])
    by_market = lines.where(F.col("market_pair").isNotNull()).groupBy("game_id", "player_id", "market_pair", "kind").agg(*sums)
    anyone, own, sides = (
        _pairs_of_kinds(by_game, ["game_id"]),
        _pairs_of_kinds(by_player.where(F.col("player_id").isNotNull()), ["game_id", "player_id"]),
        _pairs_of_kinds(by_market, ["game_id", "player_id", "market_pair"]),
    )
    counted = ["pairs", "both_won", "expected"]

    def part(pairs: DataFrame, same_player: Column, sign: int) -> DataFrame:
        return pairs.select("game_id", "kind_1", "kind_2", same_player.alias("same_player"), *[(F.col(c) * sign).alias(c) for c in counted])

    parts = part(anyone, F.lit(False), 1).union(part(own, F.lit(False), -1)).union(part(own, F.lit(True), 1))
    parts = parts.union(part(sides, F.col("player_id").isNotNull(), -1))
    # What is taken away is settled within each game, where sums are small and rounding does no harm.
    per_game = parts.groupBy("game_id", "kind_1", "kind_2", "same_player").agg(*[F.sum(c).alias(c) for c in counted]).where("pairs > 0")
    leagues = games.select("game_id", F.lower("league").alias("league")).distinct()
    by = ["league", "kind_1", "kind_2", "same_player"]
    totals = per_game.join(leagues, "game_id").groupBy(*by).agg(*[F.sum(c).alias(c) for c in counted])
    return totals.select(
        *by, F.col("pairs").cast("long").alias("pairs"), (F.col("both_won") / F.col("pairs")).alias("both_won"),
        (F.col("expected") / F.col("pairs")).alias("expected"), (F.col("both_won") / F.col("expected")).alias("lift"),
    )


def fit_calibration(settled: DataFrame) -> IsotonicRegressionModel:
    """The non-decreasing function of ``p`` closest to the outcomes ``y`` in squared error.

    Lines are first reduced to one weighted row per probability, so the fit
    sees as many rows as there are different prices, however many lines.
    """
    per_p = settled.groupBy("p").agg(F.avg("y").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="p", weightCol="weight", predictionCol="p_fair").fit(per_p)


def calibrate(prices: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """Add the fair win probability ``p_fair`` of quoted probabilities ``p``."""
    return model.transform(prices)


def calibration_map(settled: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """Each closing price with its lines, quoted probability, win rate and fair probability."""
    per_price = settled.groupBy("odds", "p").agg(F.count(F.lit(1)).alias("lines"), F.avg("y").alias("win_rate"))
    return calibrate(per_price, model).select("odds", "lines", "p", "win_rate", "p_fair")
