"""Price expressions: parsing American odds text and converting it to probability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign, then a decimal number (no exponent), or a NaN / infinity word.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
SPECIAL_TEXT = r"^(?i)[+-]?(nan|inf|infinity)$"


def strip(text: Column) -> Column:
    """A text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_odds(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Read American odds as a double.

    Surrounding white space is ignored and a leading '+' is allowed.  NaN and
    infinities, in any case, are kept as such; any other text is null.  Numeric
    input is cast directly.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.NumericType):
        return c.cast("double")
    text = strip(c.cast("string"))
    unsigned = F.regexp_replace(text, r"^\+", "")
    special = F.lower(unsigned)
    return (
        F.when(text.rlike(DECIMAL_TEXT), unsigned.try_cast(T.DoubleType()))
        .when(text.rlike(SPECIAL_TEXT),
              F.when(special.contains("nan"), F.lit(float("nan")))
              .when(special.startswith("-"), F.lit(float("-inf")))
              .otherwise(F.lit(float("inf"))))
    )


def implied_probability(odds: Column | str) -> Column:
    """Implied win probability of American odds.

    ``-o/(-o+100)`` for o <= -100, ``100/(o+100)`` for o >= 100; null for NaN,
    infinities and the undefined band -100 < o < 100.
    """
    o = F.col(odds) if isinstance(odds, str) else odds
    finite = ~F.isnan(o) & (F.abs(o) < F.lit(float("inf")))
    return (
        F.when(finite & (o <= F.lit(-100.0)), -o / (-o + F.lit(100.0)))
        .when(finite & (o >= F.lit(100.0)), F.lit(100.0) / (o + F.lit(100.0)))
    )


# The two sides of a two-sided market, as words inside the market name.
SIDE_PAIRS = (("_over_", "_under_"), ("_cover_", "_fail_"))


def market_side(market: Column | str) -> Column:
    """1 for the first side (over, cover), 2 for the second (under, fail), else null."""
    m = F.col(market) if isinstance(market, str) else market
    expr = None
    for first, second in SIDE_PAIRS:
        for side, word in ((1, first), (2, second)):
            cond = m.contains(word)
            expr = F.when(cond, F.lit(side)) if expr is None else expr.when(cond, F.lit(side))
    return expr


def market_pair(market: Column | str) -> Column:
    """The market name with its side word replaced by '*', null for one-sided markets."""
    m = F.col(market) if isinstance(market, str) else market
    expr = None
    for first, second in SIDE_PAIRS:
        for word in (first, second):
            repl = F.regexp_replace(m, word, "_*_")
            expr = F.when(m.contains(word), repl) if expr is None else expr.when(m.contains(word), repl)
    return expr
