"""Reusable DuckDB SQL fragments for the reference SQL of the batch jobs.

The reference SQL states each job's result independently of Spark; tests run it
in DuckDB over the same Parquet tables (registered as views under their table
names) and compare.  Timestamps come out as naive UTC ``TIMESTAMP`` values.
"""

from __future__ import annotations


def ts_sql(x: str) -> str:
    """DuckDB form of the timestamp rule for a text column ``x``."""
    num = f"TRY_CAST(trim({x}) AS DECIMAL(38,6))"
    return f"""(CASE
  WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}') THEN
    make_timestamp(epoch_us(TRY_CAST(CASE WHEN regexp_matches({x}, '[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?\\s*(Z|z|[+-]\\d{{2}}(:?\\d{{2}})?)$')
      THEN {x} ELSE {x} || 'Z' END AS TIMESTAMPTZ)))
  WHEN regexp_matches({x}, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*$') THEN
    CASE WHEN abs(TRY_CAST(trim({x}) AS DOUBLE)) < 1e11 THEN make_timestamp(CAST(trunc({num} * 1000000) AS BIGINT))
         WHEN abs(TRY_CAST(trim({x}) AS DOUBLE)) < 1e14 THEN make_timestamp(CAST(trunc({num} * 1000) AS BIGINT))
    END
END)"""


def odds_sql(x: str) -> str:
    """DuckDB form of the odds text rule for a text column ``x``."""
    t = f"trim({x})"
    return f"""(CASE
  WHEN regexp_matches({t}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$') THEN TRY_CAST(ltrim({t}, '+') AS DOUBLE)
  WHEN regexp_matches(lower({t}), '^[+-]?(nan|inf|infinity)$') THEN
    CASE WHEN contains(lower({t}), 'nan') THEN CAST('NaN' AS DOUBLE)
         WHEN starts_with({t}, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
END)"""


def implied_sql(o: str) -> str:
    """DuckDB implied probability of American odds ``o``."""
    return f"""(CASE WHEN isfinite({o}) AND {o} <= -100 THEN -{o} / (-{o} + 100.0)
      WHEN isfinite({o}) AND {o} >= 100 THEN 100.0 / ({o} + 100.0) END)"""


RECORD_COLS = (
    "event_uid, event_ts, ingest_ts, league, game_id, team_id, player_id, market, odds, "
    "model_version, source_topic, source_partition, source_offset"
)

CAST_SELECT = f"""SELECT event_uid, {ts_sql('event_ts')} AS event_ts, {ts_sql('ingest_ts')} AS ingest_ts,
  league, game_id, team_id, player_id, market, {odds_sql('odds')} AS odds, model_version,
  source_topic, source_partition, source_offset"""

def normalized_sql(source: str = "bronze_updates", extra: str = "") -> str:
    """Normalized records of the raw rows of ``source`` (a table name or a parenthesized query).

    ``extra`` names raw columns to carry along after the record columns.
    """
    carry = f", {extra}" if extra else ""
    return f"""SELECT event_uid, event_ts, ingest_ts, lower(league) AS league, game_id, team_id, player_id,
  lower(market) AS market, odds, model_version, source_topic, source_partition, source_offset{carry}
FROM ({CAST_SELECT}{carry} FROM {source}) c
WHERE event_uid IS NOT NULL AND event_ts IS NOT NULL AND odds IS NOT NULL"""


NORMALIZED = normalized_sql()

# silver_prior with its zoned timestamps as naive UTC values.
SILVER_PRIOR = """SELECT event_uid, make_timestamp(epoch_us(event_ts)) AS event_ts,
  make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, league, game_id, team_id, player_id, market, odds,
  model_version, source_topic, source_partition, source_offset, dt FROM silver_prior"""

LATEST_ORDER_SQL = (
    "event_ts DESC NULLS LAST, ingest_ts DESC NULLS LAST, source_offset DESC NULLS LAST, odds DESC NULLS LAST, "
    "model_version DESC NULLS LAST, source_topic DESC NULLS LAST, source_partition DESC NULLS LAST, "
    "game_id DESC NULLS LAST, team_id DESC NULLS LAST, player_id DESC NULLS LAST, league DESC NULLS LAST, "
    "market DESC NULLS LAST, event_uid DESC NULLS LAST"
)


def latest_sql(source: str, keys: str = "event_uid") -> str:
    return f"""SELECT {RECORD_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {LATEST_ORDER_SQL}) AS rn FROM ({source}) s
) w WHERE rn = 1"""


CURATED = latest_sql(NORMALIZED)


def utc_date_sql(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%d')"


def dated_latest_sql(source: str) -> str:
    """Latest revision per uid over ``source`` (record columns), with its UTC date."""
    return f"SELECT *, {utc_date_sql('event_ts')} AS dt FROM ({latest_sql(source)}) w"
