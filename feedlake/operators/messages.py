"""Message operators over Kafka-style envelopes (batch or streaming DataFrames).

Envelopes have the column layout of Spark's Kafka source: ``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``headers``.  Values are
UTF-8 JSON.  Decoding uses Spark's VARIANT type: one JVM-side parse per value,
after which each field's JSON type and typed value are read without
re-parsing.  Every operator is stateless and row-preserving, so it runs the
same in a micro-batch as in a batch job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.contract import (
    INTERNAL_FIELDS,
    INTERNAL_TOPIC_PREFIX,
    PUBLIC_TOPIC_PREFIX,
    RAW_TOPIC_PREFIX,
    VENDOR_TOPIC_PREFIX,
)
from feedlake.functions.json import listed_with_mark, object_members

# JSON kinds a payload field may have.  A JSON null is accepted for every kind.
STRING = "string"
INTEGER = "integer"
NUMBER = "number"
OBJECT = "object"

_SQL_TYPE = {STRING: "string", INTEGER: "bigint", NUMBER: "double", OBJECT: "variant"}

# Fields of an internal odds update, with their JSON kinds (times are epoch ms).
UPDATE_FIELDS: Mapping[str, str] = {
    "event_uid": STRING,
    "event_ts": INTEGER,
    "ingest_ts": INTEGER,
    "league": STRING,
    "game_id": STRING,
    "team_id": STRING,
    "player_id": STRING,
    "market": STRING,
    "odds": NUMBER,
    "model_version": STRING,
    "source_topic": STRING,
    "source_partition": INTEGER,
    "source_offset": INTEGER,
}
UPDATE_REQUIRED = ("event_uid", "event_ts", "odds")

# Fields of a vendor event, with their JSON kinds.
VENDOR_FIELDS: Mapping[str, str] = {
    "event_id": INTEGER,
    "league": STRING,
    "game_id": STRING,
    "event_type": STRING,
    "occurred_at": STRING,
    "team_id": STRING,
    "player_id": STRING,
    "period": INTEGER,
    "seq": INTEGER,
    "stats": OBJECT,
    "model_version": STRING,
}
VENDOR_REQUIRED = ("event_id", "league", "game_id")
#: The fields that a vendor event carries in its headers too.
VENDOR_HEADERS = ("league", "game_id", "event_id", "model_version")

MALFORMED = "malformed"
TYPE_MISMATCH = "type_mismatch"
MISSING_REQUIRED = "missing_required"

#: The headers that tell why a message was set aside, in their order.
ERROR_CONTEXT = ("error", "stage", "topic", "partition", "offset")

INTERNAL_TOPIC_PATTERN = r"^odds\.updates\.internal\.[^.]+$"
VENDOR_TOPIC_PATTERN = r"^vendor\.raw\.events\.[^.]+$"

#: Whole numbers that a typed record can hold: times in epoch milliseconds of the years 1 to 9999, 32-bit partitions.
_RANGES = {
    "event_ts": (-62_135_596_800_000, 253_402_300_799_999),
    "ingest_ts": (-62_135_596_800_000, 253_402_300_799_999),
    "source_partition": (-(2**31), 2**31 - 1),
}
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Column holding the parsed value, computed once per row and then read field by field.
_PARSED = "__json"


def json_value(value: Column | str = "value") -> Column:
    """The message value parsed as VARIANT; null when absent, empty or not one valid JSON value.

    Spark's parser stops after the first value.  The text is therefore parsed as the first
    element of a list, which has the end mark as its second only if nothing else follows.
    """
    v = F.col(value) if isinstance(value, str) else value
    listed, mark = listed_with_mark(v.cast("string"))
    whole = lambda a: F.when(F.try_variant_get(a, "$[1]", "string") == mark, F.variant_get(a, "$[0]", "variant"))
    return F.get(F.transform(F.array(F.try_parse_json(listed)), whole), F.lit(0))


def _kind_ok(type_name: Column, kind: str) -> Column:
    """Whether a field's variant type name fits ``kind`` (JSON null always fits)."""
    if kind == STRING:
        ok = type_name == F.lit("STRING")
    elif kind == INTEGER:
        ok = type_name.isin(*_INTEGER_TYPES)
    elif kind == NUMBER:
        ok = type_name.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | type_name.startswith("DECIMAL")
    else:
        ok = type_name.startswith("OBJECT")
    return type_name.isNull() | (type_name == F.lit("VOID")) | ok


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _field_value(v: Column, name: str, kind: str) -> Column:
    if kind == OBJECT:
        # Nested objects stay VARIANT, so readers can pick fields without re-parsing.
        return F.try_variant_get(v, f"$.{name}", "variant")
    return F.try_variant_get(v, f"$.{name}", _SQL_TYPE[kind])


def decode_records(
    df: DataFrame,
    fields: Mapping[str, str] = UPDATE_FIELDS,
    required: Sequence[str] = UPDATE_REQUIRED,
    value_col: str = "value",
    keep_parsed: bool = False,
) -> DataFrame:
    """Add ``tombstone``, ``error`` and ``payload`` (typed fields) to each envelope.

    With ``keep_parsed`` the parsed value is kept as a VARIANT column
    ``parsed``, for later steps that re-shape the whole object.

    ``error`` is the first of 'malformed' (empty, cut short, or not just
    one JSON object), 'type_mismatch' (a known field of the wrong JSON type or out of range) and
    'missing_required'.  A null value is a tombstone, not an error.  ``payload``
    is null when either is set.  Unknown fields are ignored; text is kept as
    given.

    The work is staged in three projections -- parse once, read each field's
    JSON type and typed value once, then judge -- so no expression is
    evaluated twice per row.
    """
    value = F.col(value_col)
    parsed = df.withColumn(_PARSED, json_value(value))
    v = F.col(_PARSED)
    names = list(fields)
    probed = parsed.select(
        "*",
        F.schema_of_variant(v).startswith("OBJECT").alias("__obj"),
        F.array(*[_field_type(v, n) for n in names]).alias("__types"),
        F.struct(*[_field_value(v, n, k).alias(n) for n, k in fields.items()]).alias("__values"),
    )
    types_ok = F.lit(True)
    for i, (name, kind) in enumerate(fields.items()):
        types_ok = types_ok & _kind_ok(F.col("__types")[i], kind)
        if name in _RANGES and kind == INTEGER:
            types_ok = types_ok & F.coalesce(F.col(f"__values.{name}").between(*_RANGES[name]), F.lit(True))
    present = F.lit(True)
    for name in required:
        present = present & F.col(f"__values.{name}").isNotNull()
    tomb = value.isNull()
    err = (
        F.when(tomb, F.lit(None).cast("string"))
        .when(v.isNull() | ~F.col("__obj"), F.lit(MALFORMED))
        .when(~types_ok, F.lit(TYPE_MISMATCH))
        .when(~present, F.lit(MISSING_REQUIRED))
    )
    judged = probed.select("*", tomb.alias("tombstone"), err.alias("error"))
    fields_out = [
        F.col("tombstone").alias("tombstone"),
        F.col("error").alias("error"),
        F.when(~F.col("tombstone") & F.col("error").isNull(), F.col("__values")).alias("payload"),
    ]
    if keep_parsed:
        fields_out.append(v.alias("parsed"))
    outcome = F.struct(*fields_out)
    # The decoded columns come out of a one-row generator.  Catalyst pushes
    # filters through projections by copying their expressions, which would
    # re-parse the JSON once per field inside the filter; it cannot push a
    # filter on generated columns below the generator, so the parse stays
    # single.  Filters on envelope columns still reach the scan.
    return judged.select(*df.columns, F.inline(F.array(outcome)))


def update_records(decoded: DataFrame, keep: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Good decoded updates as typed 13-column records, lineage filled from the envelope.

    Epoch-millisecond times become timestamps; ``source_topic``,
    ``source_partition`` and ``source_offset`` fall back to the envelope's
    topic, partition and offset when the payload leaves them null.  ``keep``
    names envelope columns to carry after the record columns.
    """
    p = "payload."
    good = decoded.where(F.col("payload").isNotNull())
    return good.select(
        F.col(p + "event_uid").alias("event_uid"),
        F.timestamp_millis(F.col(p + "event_ts")).alias("event_ts"),
        F.timestamp_millis(F.col(p + "ingest_ts")).alias("ingest_ts"),
        *[F.col(p + c).alias(c) for c in ("league", "game_id", "team_id", "player_id", "market", "odds", "model_version")],
        F.coalesce(F.col(p + "source_topic"), F.col("topic")).alias("source_topic"),
        F.coalesce(F.col(p + "source_partition").cast("int"), F.col("partition")).alias("source_partition"),
        F.coalesce(F.col(p + "source_offset"), F.col("offset")).alias("source_offset"),
        *[F.col(c) for c in keep],
    )


def select_topics(df: DataFrame, pattern: str = INTERNAL_TOPIC_PATTERN, exclude_dlq: bool = True) -> DataFrame:
    """Rows on topics matching an anchored pattern; dead-letter topics excluded by default.

    New topics that match are picked up as they appear, as a Kafka
    ``subscribePattern`` would.
    """
    cond = F.col("topic").rlike(pattern)
    if exclude_dlq:
        cond = cond & ~F.col("topic").endswith(".dlq")
    return df.where(cond)


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Skip messages whose value is null; an empty value is kept."""
    return df.where(F.col("value").isNotNull())


def route_topic(topic: Column | str, pattern: str, replacement: str) -> Column:
    """Anchored regex rename of a topic; non-matching topics are left unchanged."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.when(t.rlike(pattern), F.regexp_replace(t, pattern, replacement)).otherwise(t)


def public_topic(topic: Column | str = "topic") -> Column:
    """'odds.updates.internal.X' to 'odds.updates.public.X' (X without dots), case-sensitive."""
    prefix = INTERNAL_TOPIC_PREFIX.replace(".", r"\.")
    return route_topic(topic, rf"^{prefix}([^.]+)$", PUBLIC_TOPIC_PREFIX + "$1")


def raw_topic(topic: Column | str = "topic") -> Column:
    """'vendor.raw.events.X' to 'raw.events.X' (X without dots)."""
    prefix = VENDOR_TOPIC_PREFIX.replace(".", r"\.")
    return route_topic(topic, rf"^{prefix}([^.]+)$", RAW_TOPIC_PREFIX + "$1")


def key_by(df: DataFrame, field: str = "game_id", value_col: str = "value") -> DataFrame:
    """Replace the key with the UTF-8 bytes of a top-level text field of the payload.

    The key is null when the value is null, not a JSON object, or lacks that
    text field.  The value is left as it was.
    """
    v = json_value(value_col)
    text = F.when(_field_type(v, field) == F.lit("STRING"), F.variant_get(v, f"$.{field}", "string"))
    return df.withColumn("key", text.cast("binary"))


def header_list(values: Mapping[str, Column]) -> Column:
    """Array of (name, UTF-8 text) headers for the values that are not null."""
    entries = [F.struct(F.lit(name).alias("key"), c.cast("binary").alias("value")) for name, c in values.items()]
    return F.filter(F.array(*entries), lambda h: h["value"].isNotNull())


def header_values(v: Column, fields: Sequence[str]) -> Column:
    """Array of (field, UTF-8 text) headers for the payload fields present and non-null."""
    return header_list({name: F.try_variant_get(v, f"$.{name}", "string") for name in fields})


def add_headers(df: DataFrame, fields: Sequence[str], value_col: str = "value") -> DataFrame:
    """Append one header per listed payload field that is present and non-null.

    Existing headers keep their order.  Malformed, truncated or null values add
    no headers.
    """
    v = json_value(value_col)
    extra = F.when(F.schema_of_variant(v).startswith("OBJECT"), header_values(v, fields))
    existing = F.coalesce(F.col("headers"), F.array().cast(df.schema["headers"].dataType))
    return df.withColumn("headers", F.concat(existing, F.coalesce(extra, F.array().cast(df.schema["headers"].dataType))))


def _object_map(text: Column) -> Column:
    return F.from_json(text, "map<string,variant>")


def strip_fields(df: DataFrame, names: Sequence[str] = INTERNAL_FIELDS, value_col: str = "value") -> DataFrame:
    """Remove top-level fields from JSON-object values; absent names are ignored.

    Adds ``fields`` (sorted remaining names) and ``public_value`` (the remaining
    object as JSON text).  Values that are null or not JSON objects give nulls.
    """
    return publish_fields(df, drop=names, value_col=value_col)


def publish_fields(
    df: DataFrame,
    drop: Sequence[str] = (),
    keep: Sequence[str] | None = None,
    value_col: str = "value",
    is_object: Column | None = None,
    parsed: Column | None = None,
) -> DataFrame:
    """Re-encode JSON-object values without the ``drop`` fields and, if given, only the ``keep`` fields.

    Adds ``fields`` (sorted names of the published object) and ``public_value``
    (its JSON text); both are null for values that are not JSON objects.
    ``is_object`` and ``parsed`` (the value as VARIANT) may pass what an
    earlier decode already knows, so the value is not parsed again.
    """
    text = F.col(value_col).cast("string")
    obj = is_object if is_object is not None else F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT")
    as_map = _object_map(text) if parsed is None else F.try_variant_get(parsed, "$", "map<string,variant>")

    def wanted(k: Column) -> Column:
        cond = ~k.isin(*drop) if drop else F.lit(True)
        if keep is not None:
            cond = cond & k.isin(*keep)
        return cond

    staged = df.withColumn("__kept", F.when(obj, F.map_filter(as_map, lambda k, _v: wanted(k))))
    return staged.withColumns(
        {"fields": F.sort_array(F.map_keys("__kept")), "public_value": F.to_json("__kept")}
    ).drop("__kept")


def schema_profile(messages: DataFrame) -> DataFrame:
    """The fields and JSON types that the messages of each topic really have, and since when.

    Messages delivered more than once count once; values that are not one JSON object are left
    out.  Messages are first counted by their whole shape, of which a topic has few, so that
    only shapes are taken apart into fields.
    """
    position = ("topic", "partition", "offset")
    shaped = messages.select(*position, "timestamp", object_members(F.col("value").cast("string")).alias("shape"))
    once = shaped.where(F.col("shape").isNotNull()).groupBy(*position).agg(F.min(F.struct("timestamp", "shape")).alias("m"))
    seen = lambda t0, t1: [F.min(t0).alias("first_seen"), F.max(t1).alias("last_seen")]
    shapes = once.groupBy("topic", "m.shape").agg(F.count(F.lit(1)).alias("messages"), *seen("m.timestamp", "m.timestamp"))
    fields = shapes.select("topic", F.inline("shape"), "messages", "first_seen", "last_seen")
    counts = fields.groupBy("topic", "path", "json_type").agg(F.sum("messages").alias("messages"), *seen("first_seen", "last_seen"))
    # The outermost object has no path and is in every message, so its count is the topic's.
    everything = F.max(F.when(F.col("path").isNull(), F.col("messages"))).over(Window.partitionBy("topic"))
    shares = counts.withColumn("share", F.col("messages") / everything).where(F.col("path").isNotNull())
    return shares.select("topic", "path", "json_type", "messages", "share", "first_seen", "last_seen")


def repair_event_id(value: Column | str = "value") -> Column:
    """The message with an ``event_id`` of text, such as "E123" or "123", as a JSON integer; null if there is none to repair.

    Every other field keeps its value and place. Ids beyond a signed 64-bit integer are not repaired.
    """
    v = F.col(value) if isinstance(value, str) else value
    digits = F.regexp_extract(F.try_variant_get(json_value(v), "$.event_id", "string"), r"\AE?([0-9]+)\z", 1)
    given_as_text = _field_type(json_value(v), "event_id") == "STRING"
    number = F.when(given_as_text, digits.try_cast("bigint"))
    changed = lambda n: F.transform_values(_object_map(v.cast("string")), lambda k, x: F.when(k == "event_id", n.cast("variant")).otherwise(x))
    return F.transform(F.array(number), lambda n: F.when(n.isNotNull(), F.to_json(changed(n)).cast("binary")))[0]


def error_context(
    error: Column | str, stage: str, topic: str = "topic", partition: str = "partition", offset: str = "offset"
) -> Column:
    """Headers that tell why, at which stage and from which position a message was set aside."""
    values = (
        F.col(error) if isinstance(error, str) else error,
        F.lit(stage),
        F.col(topic),
        F.col(partition).cast("string"),
        F.col(offset).cast("string"),
    )
    entries = zip(ERROR_CONTEXT, values, strict=True)
    return F.array(*[F.struct(F.lit(k).alias("key"), c.cast("binary").alias("value")) for k, c in entries])


def without_error_context(headers: Column | str = "headers") -> Column:
    """A dead letter's headers as they were before its error context was added at their end."""
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.slice(h, 1, F.greatest(F.size(h) - len(ERROR_CONTEXT), F.lit(0)))


def error_headers(df: DataFrame, stage: str) -> Column:
    """A dead row's own headers, followed by its error context."""
    existing = F.coalesce(F.col("headers"), F.array().cast(df.schema["headers"].dataType))
    return F.concat(existing, error_context("error", stage))


def mark_dead_letters(decoded: DataFrame, dlq_topic: str, stage: str) -> DataFrame:
    """Add ``stage``, ``dlq_topic`` and ``dlq_headers`` (own headers and error context) to rows with an error; nulls to others."""
    dead = F.col("error").isNotNull()
    context = {"stage": F.lit(stage), "dlq_topic": F.lit(dlq_topic), "dlq_headers": error_headers(decoded, stage)}
    return decoded.withColumns({name: F.when(dead, value) for name, value in context.items()})


def split_dead_letters(decoded: DataFrame, dlq_topic: str, stage: str) -> tuple[DataFrame, DataFrame]:
    """Split decoded envelopes into (good, dead).

    Good rows (including tombstones) have no error.  Dead rows keep their raw
    key and value and gain what ``mark_dead_letters`` adds.  Good plus dead equals
    the input; no row is in both.
    """
    good = decoded.where(F.col("error").isNull())
    return good, mark_dead_letters(decoded, dlq_topic, stage).where(F.col("error").isNotNull())
