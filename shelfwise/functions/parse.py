"""Parsing of text feeds into typed values.

Raw feeds arrive as text.  Bad values become NULL instead of failing the job,
which is also why every parser uses `try_` functions: Spark runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import strip_ws

# An ISO calendar date, alone or followed by a space or `T` and a time of day
# (optionally with seconds, fraction and zone).  Anything else is not a date.
ISO_DATE_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
)

# Plain decimal text: optional sign, digits with an optional fraction.
# `NaN`, `inf` and exponents are not decimal text.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


# The same two languages as capturing patterns: group 1 is the value to cast.
_ISO_DATE_CAPTURE = (
    r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?)?$"
)
_DECIMAL_CAPTURE = r"^([+-]?(?:\d+(?:\.\d*)?|\.\d+))$"


def parse_date(c: Column, is_stripped: bool = False) -> Column:
    """ISO `yyyy-MM-dd` text (time of day allowed and dropped) -> date; else NULL.

    Impossible dates such as `2026-02-30` and other formats (`31/12/2026`,
    `2026/01/05`) are NULL.  The text is read once: an anchored extract
    returns the day part of a well-formed value (empty otherwise) and Spark's
    date cast checks the calendar.  Reading the value once keeps the
    expression small when the optimizer inlines it into pushed-down filters.
    """
    t = c if is_stripped else strip_ws(c)
    return F.regexp_extract(t, _ISO_DATE_CAPTURE, 1).try_cast("date")


def parse_number(c: Column, is_stripped: bool = False) -> Column:
    """Decimal text -> double; blank, NaN and other text -> NULL."""
    t = c if is_stripped else strip_ws(c)
    return F.regexp_extract(t, _DECIMAL_CAPTURE, 1).try_cast("double")


def parse_truncated_int(c: Column, default: int | None = 0, is_stripped: bool = False) -> Column:
    """Decimal text truncated toward zero to an int; unparseable -> `default`."""
    v = parse_number(c, is_stripped).try_cast("int")
    return v if default is None else F.coalesce(v, F.lit(default))


def nan_to_null(c: Column) -> Column:
    """Floating NaN -> NULL, so NaN never compares or sums as a number."""
    return F.when(~F.isnan(c), c)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
