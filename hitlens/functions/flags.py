"""Readings of the agent parser's declared-bot field.

The field arrives as an integer in the current log layout and as text
(``'0'``, ``'0.0'``, ``'NaN'``, empty, ...) in the older one. Every rule first
reads it as a number, with NaN and unreadable text as null, and never returns
null itself:

* ``positive``  -- value > 0; used by the outlier and bot analyses.
* ``nonzero``   -- value present and not 0; used by the activity profiles.
* exactly 1     -- the rows removed before page-counter checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOT_RULES = ("positive", "nonzero")

# Exact numeric reading of the declared-bot field, added by readers of both
# layouts: the typed ``ua_is_bot`` keeps whole numbers only.
BOT_VALUE = "ua_is_bot_value"


def bot_field(df) -> str | None:
    """The column the bot rules should read: the exact numeric reading when the
    reader provided it, else ``ua_is_bot``; None when neither exists."""
    if BOT_VALUE in df.columns:
        return BOT_VALUE
    return "ua_is_bot" if "ua_is_bot" in df.columns else None


def _as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bot_number(col: str | Column = "ua_is_bot") -> Column:
    """The field as a double; null when null, empty, unreadable or NaN."""
    value = _as_column(col).try_cast("double")
    return F.when(~F.isnan(value), value)


def declared_positive(col: str | Column = "ua_is_bot") -> Column:
    return F.coalesce(bot_number(col) > 0, F.lit(False))


def declared_nonzero(col: str | Column = "ua_is_bot") -> Column:
    return F.coalesce(bot_number(col) != 0, F.lit(False))


def declared_exactly_one(col: str | Column = "ua_is_bot") -> Column:
    return F.coalesce(bot_number(col) == 1, F.lit(False))


def declared_bot(col: str | Column = "ua_is_bot", rule: str = "positive") -> Column:
    if rule == "positive":
        return declared_positive(col)
    if rule == "nonzero":
        return declared_nonzero(col)
    raise ValueError(f"unknown bot rule {rule!r}; expected one of {BOT_RULES}")


def whole_number_int(col: str | Column) -> Column:
    """The field as an int when it reads as a whole number ('0.0' gives 0)."""
    value = bot_number(col)
    return F.when(value == F.floor(value), value.try_cast("int"))
