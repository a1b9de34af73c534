"""Enrichment of updates with reference data: games, teams and rosters.

Reference tables are joined on unique keys with left joins, so the row count
never changes.  The planner broadcasts a reference table only when its
measured size is under the broadcast threshold; otherwise it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(updates: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add game attributes (by game_id) and team attributes (by team_id) to each update."""
    g = games.select(
        "game_id", "home_team_id", "away_team_id", "scheduled_start", F.col("status").alias("game_status")
    )
    t = teams.select("team_id", F.col("city").alias("team_city"), F.col("name").alias("team_name"))
    return updates.join(g, "game_id", "left").join(t, "team_id", "left").select(
        *updates.columns, "home_team_id", "away_team_id", "scheduled_start", "game_status", "team_city", "team_name"
    )


def game_sheet(games: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per game with the home and away team as 'City Name' (null when unknown)."""
    label = teams.select("team_id", F.concat_ws(" ", "city", "name").alias("label"))
    home = label.select(F.col("team_id").alias("home_team_id"), F.col("label").alias("home_team"))
    away = label.select(F.col("team_id").alias("away_team_id"), F.col("label").alias("away_team"))
    return games.join(home, "home_team_id", "left").join(away, "away_team_id", "left").select(
        "game_id", "league", "scheduled_start", "status", "home_team", "away_team", "venue"
    )


def roster_spells(players: DataFrame) -> DataFrame:
    """One row per player with the list ``spells`` of its roster rows, by ``valid_from``."""
    spell = F.struct("valid_from", "valid_to", "team_id")
    return players.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(F.sort_array(F.collect_set(spell)).alias("spells"))


def roster_team(at: Column) -> Column:
    """The team of the last begun of the ``spells`` that are valid at a time, on [valid_from, valid_to)."""
    valid = F.filter("spells", lambda s: (s["valid_from"] <= at) & (s["valid_to"].isNull() | (at < s["valid_to"])))
    return F.get(F.reverse(valid), F.lit(0))["team_id"]


def roster_as_of(updates: DataFrame, players: DataFrame) -> DataFrame:
    """Each player update with the player's roster team at its event time.

    A player's few roster rows are joined as one list, so an update stays one row even
    where they overlap; the latest ``valid_from`` counts then.
    """
    u = updates.where(F.col("player_id").isNotNull()).select("event_uid", "player_id", "event_ts", "team_id")
    joined = u.join(roster_spells(players), "player_id", "left").withColumn("roster_team_id", roster_team(F.col("event_ts")))
    return joined.select(
        "event_uid", "player_id", "event_ts", "team_id", "roster_team_id",
        (F.col("roster_team_id") == F.col("team_id")).alias("team_matches"),
    )


def orphans(updates: DataFrame, games: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Per (kind, league): updates whose game, team or player id the reference data lacks.

    One pass over the updates: each update yields its non-null ids tagged by
    kind, which are anti-joined against the tagged reference ids (small, so
    the planner broadcasts them) and counted.
    """
    ids = F.explode(
        F.array(
            F.struct(F.lit("game").alias("kind"), F.col("game_id").alias("id")),
            F.struct(F.lit("team").alias("kind"), F.col("team_id").alias("id")),
            F.struct(F.lit("player").alias("kind"), F.col("player_id").alias("id")),
        )
    ).alias("ref")
    tagged = updates.select("league", ids).select("league", "ref.kind", "ref.id").where(F.col("id").isNotNull())
    known = (
        games.select(F.lit("game").alias("kind"), F.col("game_id").alias("id"))
        .unionByName(teams.select(F.lit("team").alias("kind"), F.col("team_id").alias("id")))
        .unionByName(players.select(F.lit("player").alias("kind"), F.col("player_id").alias("id")))
        .distinct()
    )
    missing = tagged.join(known, ["kind", "id"], "left_anti")
    return missing.groupBy("kind", "league").agg(
        F.count(F.lit(1)).alias("updates"), F.countDistinct("id").alias("distinct_ids")
    )
