"""Text cleaning for identifiers and category labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match Unicode white space (no-break space, line separators, ...),
# not just ASCII; Spark's trim() only removes the space character.
_EDGE_WS = r"(?U)^\s+|\s+$"
_WS_RUN = r"(?U)\s+"

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    ["\t", "\n", "\u000b", "\u000c", "\r", " ", "\u0085", "\u00a0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)

_literal_cache: dict[int, list[Column]] = {}


def _white_space_literals() -> list[Column]:
    """The white-space characters as literal columns, built once per JVM."""
    from pyspark import SparkContext

    key = id(SparkContext._jvm)
    if key not in _literal_cache:
        _literal_cache.clear()
        _literal_cache[key] = [F.lit(ch) for ch in WHITE_SPACE]
    return _literal_cache[key]


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL.

    Most values carry no padding, so a set lookup of the first and last
    character guards the regular expression, which then runs only on padded
    values.
    """
    ws = _white_space_literals()
    padded = F.substring(c, 1, 1).isin(*ws) | F.substring(c, -1, 1).isin(*ws)
    return F.when(padded, F.regexp_replace(c, _EDGE_WS, "")).otherwise(c)


def standardize_id(c: Column) -> Column:
    """Identifier key: stripped and upper-cased, so `' st000001 '` matches `ST000001`."""
    return F.upper(strip_ws(c))


def normalize_category(c: Column) -> Column:
    """Category key: NULL -> `unknown`; else stripped, lower-cased, white-space runs -> `_`.

    `Home Care` becomes `home_care` but `HomeCare` becomes `homecare`: camel case is
    not split (see `split_camel_case_category` for the variant that does).
    """
    key = F.regexp_replace(F.lower(strip_ws(c)), _WS_RUN, "_")
    return F.when(c.isNull(), F.lit("unknown")).otherwise(key)


def split_camel_case_category(c: Column) -> Column:
    """Category key that also splits camel case: `HomeCare` -> `home_care`."""
    split = F.regexp_replace(strip_ws(c), r"(\p{Ll})(\p{Lu})", "$1_$2")
    key = F.regexp_replace(F.lower(split), _WS_RUN, "_")
    return F.when(c.isNull(), F.lit("unknown")).otherwise(key)
