"""Latest-revision selection: one winning row per key.

The winner is the row with the greatest value of the ordering columns, compared
left to right, each descending with nulls losing and NaN above every number.
This is expressed as ``max(struct(order..., rest...))`` per key: an aggregate,
so Spark combines map-side before the shuffle and a hot key never reaches one
task with all of its rows.  The same form works on streams, where
``row_number`` is not allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.contract import BUSINESS_KEY, LATEST_ORDER, LINE_KEY, UPDATE_KEY

_WIN = "__latest"


def _order_struct(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> tuple[Column, list[str]]:
    keyset = set(keys)
    ordered = [c for c in order_by if c in df.columns and c not in keyset]
    rest = [c for c in df.columns if c not in keyset and c not in ordered]
    fields = ordered + rest
    return F.struct(*[F.col(c) for c in fields]), fields


def keep_latest(df: DataFrame, keys: Sequence[str] = UPDATE_KEY, order_by: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """One row per ``keys``: the latest under ``order_by``, then every other column.

    Null key values group together.  Exact copies collapse to one row.  The
    result ignores input order and is unchanged when applied again.
    """
    packed, _ = _order_struct(df, keys, order_by)
    winners = df.groupBy(*keys).agg(F.max(packed).alias(_WIN))
    return winners.select(*[F.col(c) if c in keys else F.col(f"{_WIN}.{c}").alias(c) for c in df.columns])


def keep_latest_by_uid(df: DataFrame) -> DataFrame:
    """The latest revision of every update (key ``event_uid``)."""
    return keep_latest(df, UPDATE_KEY, LATEST_ORDER)


def keep_latest_by_business_key(df: DataFrame) -> DataFrame:
    """The latest price per line and model version (game, player, market, model)."""
    return keep_latest(df, BUSINESS_KEY, LATEST_ORDER)


def latest_state(
    df: DataFrame,
    keys: Sequence[str] = LINE_KEY,
    order_by: Sequence[str] = ("event_ts", "ingest_ts", "source_offset"),
    carry: Sequence[str] = ("event_uid", "event_ts", "odds", "model_version"),
    count_col: str | None = "updates",
) -> DataFrame:
    """Current value per key: the latest row's ``carry`` columns, plus a row count.

    Works on batch and streaming DataFrames alike (update output mode).
    """
    fields = list(dict.fromkeys([c for c in order_by] + [c for c in carry] + [c for c in df.columns if c not in keys]))
    aggs = [F.max(F.struct(*[F.col(c) for c in fields])).alias(_WIN)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"{_WIN}.{c}").alias(c) for c in carry]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)
