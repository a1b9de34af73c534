"""JSON texts of unknown shape: whether a text is one whole value, and the members of its objects at any depth.

Strings are marked before parsing, so that each member's raw text still tells its JSON type:
a marked string keeps a quotation mark as its first character after parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_MARKED_TOKEN = r'"\\"$1"'
_MEMBER = "array<struct<path:string,json_type:string>>"
#: Parsers give up on objects nested deeper than this.
_DEEPEST = 1000


def listed_with_mark(text: Column) -> tuple[Column, Column]:
    """The text as first element of a JSON list, and the list's second element.

    Parsers stop after the first value and ignore what follows it. In this list a second and
    last element that equals the mark shows that nothing did. The mark is the text's own hash,
    so no text can hold it.
    """
    mark = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), mark


def _kind(raw: Column) -> Column:
    """The JSON type of a member from its raw text, in which strings are marked."""
    first = F.substring(raw, 1, 1)
    return (
        F.when(raw.isNull(), "null")
        .when(first == '"', "string")
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(first.isin("t", "f"), "boolean")
        .when(raw.rlike("^-?[0-9]+$"), "integer")
        .otherwise("number")
    )


def _last_of_each(entries: Column) -> Column:
    """The entries without those whose key comes again later."""
    keys = F.transform(entries, lambda e: e["key"])
    later = lambda e, i: F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"])
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(F.filter(entries, lambda e, i: ~later(e, i)))


def _members(opened: Column) -> Column:
    """The members of every object in a list of (prefix, text)."""

    def of(o: Column) -> Column:
        entries = F.transform(F.array(F.map_entries(F.from_json(o["text"], "map<string,string>", _STRICT))), _last_of_each)[0]
        return F.transform(entries, lambda e: F.struct(F.concat(o["prefix"], F.substring(e["key"], 2, 2**31 - 1)).alias("path"), e["value"].alias("raw")))

    return F.flatten(F.transform(opened, of))


def object_members(text: Column) -> Column:
    """Every distinct (path, json_type) in a JSON object at any depth, sorted; null unless the text is one whole object.

    A path is the member's name after the names of the objects around it, joined by dots.
    Arrays are not entered. Of a name repeated in one object, the last member counts. The
    outermost object itself is listed without a path.
    """
    marked, mark = listed_with_mark(F.regexp_replace(text, _STRING_TOKEN, _MARKED_TOKEN))
    parts = F.from_json(marked, "array<string>", _STRICT)
    levels = F.sequence(F.lit(1), F.least(F.lit(_DEEPEST), F.length(text) - F.length(F.replace(text, F.lit("{"), F.lit("")))))

    def enter(state: Column, _level: Column) -> Column:
        step = lambda found: F.struct(
            F.transform(F.filter(found, lambda m: m["raw"].startswith("{")), lambda m: F.struct(F.concat(m["path"], F.lit(".")).alias("prefix"), m["raw"].alias("text"))).alias("opened"),
            F.array_union(state["found"], F.transform(found, lambda m: F.struct(m["path"].alias("path"), _kind(m["raw"]).alias("json_type")))).alias("found"),
        )
        return F.transform(F.array(_members(state["opened"])), step)[0]

    def walk(list_: Column) -> Column:
        start = F.struct(
            F.array(F.struct(F.lit("").alias("prefix"), list_[0].alias("text"))).alias("opened"),
            F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit("object").alias("json_type"))).cast(_MEMBER).alias("found"),
        )
        whole = (F.size(list_) == 2) & (list_[1] == mark) & list_[0].startswith("{")
        return F.when(whole, F.sort_array(F.aggregate(levels, start, enter, lambda s: s["found"])))

    return F.transform(F.array(parts), walk)[0]
