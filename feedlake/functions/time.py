"""Time expressions that do not depend on the session or machine time zone.

All parsing happens in JVM-side built-in expressions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.sources.windows import to_utc

# A text that starts with a date and a time, separated by 'T' or a space.
ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
# A zone designator at the end of such a text: 'Z' or a +hh:mm / -hhmm offset.
ISO_ZONE_SUFFIX = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)$"
# A plain decimal or scientific number, optionally signed.
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

SECONDS_LIMIT = 1e11
MILLIS_LIMIT = 1e14

# Epoch microseconds of 0001-01-01 and of the last instant of 9999.
FIRST_MICROS = -62_135_596_800_000_000
LAST_MICROS = 253_402_300_799_999_999

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _timestamp_of(micros: Column) -> Column:
    """The timestamp of epoch microseconds; null outside the years 1 to 9999."""
    return F.when(micros.between(F.lit(FIRST_MICROS), F.lit(LAST_MICROS)), F.timestamp_micros(micros.try_cast("long")))


def _from_epoch_number(num: Column, epoch_unit: str) -> Column:
    """Epoch number (decimal) to timestamp, guessing the unit from the magnitude."""
    seconds = _timestamp_of(F.try_multiply(num, F.lit(1_000_000)))
    millis = _timestamp_of(F.try_multiply(num, F.lit(1_000)))
    if epoch_unit == "s":
        return seconds
    if epoch_unit == "ms":
        return millis
    mag = F.abs(num)
    return F.when(mag < F.lit(SECONDS_LIMIT), seconds).when(mag < F.lit(MILLIS_LIMIT), millis)


def parse_timestamp(col: Column | str, dtype: T.DataType | None = None, epoch_unit: str = "auto") -> Column:
    """Turn a timestamp, ISO text or epoch number into a UTC timestamp.

    * timestamps pass through; ``timestamp_ntz`` and ``date`` are read as UTC;
    * a number, or a numeric text, below 1e11 in magnitude is epoch seconds
      (fractions kept), below 1e14 epoch milliseconds, larger is null;
      ``epoch_unit`` ("s" or "ms") overrides the guess;
    * a text beginning ``yyyy-MM-dd`` with 'T' or a space before the time is read
      with its offset or 'Z'; without a zone it means UTC;
    * anything else, including impossible dates and bare times, is null.

    ``dtype`` is the input column's type; when it is known the right branch is
    chosen at planning time.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return F.concat(c.cast("string"), F.lit("Z")).try_cast(T.TimestampType())
    if isinstance(dtype, T.DateType):
        return F.timestamp_micros(F.unix_date(c).cast("long") * F.lit(MICROS_PER_DAY))
    if isinstance(dtype, T.NumericType):
        return _from_epoch_number(c.try_cast(T.DecimalType(38, 6)), epoch_unit)
    text = c.cast("string")
    iso = F.when(
        text.rlike(ISO_ZONE_SUFFIX), text.try_cast(T.TimestampType())
    ).otherwise(F.concat(text, F.lit("Z")).try_cast(T.TimestampType()))
    number = _from_epoch_number(F.trim(text).try_cast(T.DecimalType(38, 6)), epoch_unit)
    return F.when(text.rlike(ISO_PREFIX), iso).when(text.rlike(NUMERIC_TEXT), number)


def utc_date(ts: Column | str) -> Column:
    """'yyyy-MM-dd' of the UTC day of a timestamp, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_hour(ts: Column | str) -> Column:
    """Two-digit UTC hour '00'..'23' of a timestamp, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hours = F.pmod(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_HOUR)), F.lit(24))
    return F.lpad(hours.cast("string"), 2, "0")


def partition_hour_start(dt: Column | str, hour: Column | str) -> Column:
    """Start instant of a landing partition given its 'yyyy-MM-dd' and 'HH' values."""
    d = F.col(dt) if isinstance(dt, str) else dt
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.concat(d, F.lit("T"), h, F.lit(":00:00Z")).try_cast(T.TimestampType())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double (exact to the microsecond)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)).cast("double") / F.lit(1_000_000.0)


def ts_literal(instant) -> Column:
    """A timestamp literal for a timezone-aware ``datetime`` (or ISO text), zone-independent."""
    micros = int(round(to_utc(instant).timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))
