"""Normalization: raw landed rows to typed 13-column records.

Every step is a projection or a filter built from JVM-side expressions, so the
whole chain fuses into one code-generated stage directly above the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.contract import RECORD_SCHEMA, REQUIRED_COLUMNS
from feedlake.functions.odds import parse_odds, strip
from feedlake.functions.time import parse_timestamp, utc_date, utc_hour

LABEL_COLUMNS = ("league", "market")
TIME_COLUMNS = ("event_ts", "ingest_ts")


def fill_missing(df: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Add each schema column absent from ``df`` as a typed null; keep the rest as is."""
    present = set(df.columns)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in present]
    return df.select("*", *missing) if missing else df


def _typed(df: DataFrame, field: T.StructField) -> Column:
    dtype = df.schema[field.name].dataType
    if field.name in TIME_COLUMNS or isinstance(field.dataType, T.TimestampType):
        return parse_timestamp(F.col(field.name), dtype)
    if field.name == "odds":
        return parse_odds(F.col(field.name), dtype)
    if dtype == field.dataType:
        return F.col(field.name)
    return F.col(field.name).try_cast(field.dataType)


def cast_columns(df: DataFrame, schema: T.StructType = RECORD_SCHEMA, carry: Sequence[str] = ()) -> DataFrame:
    """Project the schema's columns in order with their types, dropping all others.

    Unparseable values become null instead of failing (ANSI-safe ``try_cast``);
    absent columns become typed nulls.  ``carry`` names input columns to keep,
    unchanged, after the schema's columns.
    """
    df = fill_missing(df, schema)
    return df.select(*[_typed(df, f).alias(f.name) for f in schema.fields], *carry)


def coerce_timestamps(df: DataFrame, cols: Iterable[str] = TIME_COLUMNS, epoch_unit: str = "auto") -> DataFrame:
    """Replace each named column by its parsed UTC timestamp (see ``parse_timestamp``)."""
    out = df
    for c in cols:
        out = out.withColumn(c, parse_timestamp(F.col(c), df.schema[c].dataType, epoch_unit))
    return out


def clean_labels(df: DataFrame, lower: Sequence[str] = LABEL_COLUMNS, trim: Sequence[str] = ()) -> DataFrame:
    """Lower-case label columns; trim white space from the id columns listed in ``trim``."""
    changes = {c: F.lower(F.col(c)) for c in lower if c in df.columns}
    changes.update({c: strip(F.col(c)) for c in trim if c in df.columns})
    return df.withColumns(changes) if changes else df


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows where every required column is non-null (NaN counts as present)."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def clamp_window(df: DataFrame, start: Column, end: Column, ts_col: str = "event_ts") -> DataFrame:
    """Keep ``start <= ts < end``: a row at start is kept, one at end is dropped."""
    return df.where((F.col(ts_col) >= start) & (F.col(ts_col) < end))


def add_time_partitions(df: DataFrame, ts_col: str = "event_ts", hour: bool = False) -> DataFrame:
    """Add ``dt`` ('yyyy-MM-dd', UTC) and optionally ``hour`` ('HH', UTC) of ``ts_col``."""
    cols = {"dt": utc_date(ts_col)}
    if hour:
        cols["hour"] = utc_hour(ts_col)
    return df.withColumns(cols)


def first_non_null(df: DataFrame, out: str, *cols: Column | str) -> DataFrame:
    """Add ``out`` as the first non-null of ``cols`` (empty text is a value)."""
    return df.withColumn(out, F.coalesce(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def normalize(
    df: DataFrame,
    schema: T.StructType = RECORD_SCHEMA,
    required: Sequence[str] = REQUIRED_COLUMNS,
    trim: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Typed, labelled and complete records: fill, cast, clean labels, drop incomplete.

    Compiles to one projection and one filter over the scan.  ``carry`` keeps
    extra input columns (such as ``landed_at``) after the record columns.
    """
    return drop_incomplete(clean_labels(cast_columns(df, schema, carry), trim=trim), required)


def conform_legacy(df: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Read an older-schema landing (epoch-millisecond times, no team or model) as records.

    Added fields take their default (null); fields the record lacks are dropped.
    """
    df = fill_missing(df, schema)
    typed = []
    for f in schema.fields:
        dtype = df.schema[f.name].dataType
        if f.name in TIME_COLUMNS and isinstance(dtype, T.NumericType):
            typed.append(parse_timestamp(F.col(f.name), dtype, epoch_unit="ms").alias(f.name))
        else:
            typed.append(_typed(df, f).alias(f.name))
    return drop_incomplete(clean_labels(df.select(*typed)))


def conform_versions(current: DataFrame, legacy: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Current-schema rows normalized, plus legacy rows converted, as one record set."""
    return normalize(current, schema).unionByName(conform_legacy(legacy, schema))


def rejection_reason(df: DataFrame) -> Column:
    """Why normalization would drop a raw row: the first failing required-field rule."""
    ts = parse_timestamp(F.col("event_ts"), df.schema["event_ts"].dataType)
    odds = parse_odds(F.col("odds"), df.schema["odds"].dataType)
    return (
        F.when(F.col("event_uid").isNull(), F.lit("missing_uid"))
        .when(ts.isNull(), F.lit("bad_event_ts"))
        .when(odds.isNull(), F.lit("bad_odds"))
    )


def split_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(normalized rows, raw rejected rows with ``reason``); together they cover the input."""
    reason = rejection_reason(df)
    rejected = df.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return normalize(df), rejected
