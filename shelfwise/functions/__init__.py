"""Column expressions shared by every operator."""

from shelfwise.functions.numeric import normal_quantile, rnd, safe_ratio
from shelfwise.functions.parse import (
    parse_date,
    parse_number,
    parse_truncated_int,
    utc_date,
)
from shelfwise.functions.text import (
    normalize_category,
    split_camel_case_category,
    standardize_id,
    strip_ws,
)

__all__ = [
    "normal_quantile",
    "rnd",
    "safe_ratio",
    "parse_date",
    "parse_number",
    "parse_truncated_int",
    "utc_date",
    "normalize_category",
    "split_camel_case_category",
    "standardize_id",
    "strip_ws",
]
