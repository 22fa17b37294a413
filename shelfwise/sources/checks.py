"""Checks on raw feeds before a run: validation, profiling and quarantine of bad values.

Each check is one aggregate pass per feed; only the small per-feed results
(a handful of rows) are ever collected, to fail a run with a clear message.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parse import parse_date, parse_number
from shelfwise.functions.text import strip_ws
from shelfwise.sources.feeds import DATE_COLUMN, FEEDS, REQUIRED_COLUMNS, RawFeeds


class FeedValidationError(RuntimeError):
    """Raised when one or more raw feeds fail validation; names every failing feed."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def validate_feed(feed: str, df: DataFrame) -> DataFrame:
    """One row: feed, rows, missing required columns, parsed dates, ok."""
    missing = sorted(set(REQUIRED_COLUMNS[feed]) - set(df.columns))
    date_col = DATE_COLUMN[feed]
    has_date = date_col is not None and date_col in df.columns
    parsed = (
        F.count(parse_date(F.col(date_col).cast("string"))) if has_date else F.lit(None)
    ).cast("long")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), parsed.alias("parsed_dates"))
    ok = (F.col("rows") > 0) & F.lit(not missing) & (
        F.col("parsed_dates").isNull() | (F.col("parsed_dates") > 0)
    )
    return agg.select(
        F.lit(feed).alias("feed"),
        "rows",
        F.lit(",".join(missing)).alias("missing_columns"),
        "parsed_dates",
        ok.alias("ok"),
    )


def validate_raw_inputs(feeds: RawFeeds) -> DataFrame:
    """Validation result of all six feeds, read as they arrive (not declared)."""
    return _union([validate_feed(f, feeds.get(f)) for f in FEEDS])


def require_valid(checks: DataFrame) -> None:
    """Fail, naming every failing feed, unless every check passed."""
    bad = checks.where(~F.col("ok")).collect()
    if bad:
        details = "; ".join(
            f"{r['feed']} (rows={r['rows']}, missing=[{r['missing_columns']}], parsed_dates={r['parsed_dates']})"
            for r in bad
        )
        raise FeedValidationError(f"invalid input feeds: {details}")


def profile_feed(feed: str, df: DataFrame) -> DataFrame:
    """Per column of one feed: position, type as read, row count, non-NULL count."""
    dtypes = dict(df.dtypes)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(dtypes[c]).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("c")).select(
        F.lit(feed).alias("feed"), "c.column_name", "c.position", "c.data_type", "rows", "c.non_null"
    )


def profile_tables(feeds: RawFeeds) -> DataFrame:
    """Profile of every column of the six feeds as read."""
    return _union([profile_feed(f, feeds.get(f)) for f in FEEDS])


# Text columns that cleaning parses, per feed, and how.
PARSED_COLUMNS: dict[str, dict[str, str]] = {
    "sales_daily": {"date": "date", "units_sold": "number", "true_demand_units": "number"},
    "inventory_daily": {"date": "date", "on_hand_close": "number"},
    "calendar": {
        "date": "date", "day_of_week": "number", "is_weekend": "number",
        "promo_flag": "number", "holiday_flag": "number",
    },
    "stores": {"city_tier": "number"},
    "purchase_orders": {
        "order_date": "date", "expected_receipt_date": "date", "order_qty": "number",
        "lead_time_days": "number",
    },
}


def _value_state(df: DataFrame, column: str, kind: str) -> tuple[Column, Column]:
    """(is missing, is unparseable) for one raw column."""
    if column not in df.columns:
        return F.lit(True), F.lit(False)
    raw = F.col(column).cast("string")
    missing = raw.isNull() | (strip_ws(raw) == "")
    parsed = parse_date(raw) if kind == "date" else parse_number(raw)
    return missing, ~missing & parsed.isNull()


def quarantine_counts(feeds: RawFeeds) -> DataFrame:
    """Per feed and parsed column: values missing, and values present but unparseable."""
    frames = []
    for feed, cols in PARSED_COLUMNS.items():
        df = feeds.get(feed)
        aggs = []
        for c, kind in cols.items():
            missing, bad = _value_state(df, c, kind)
            aggs += [F.count(F.when(missing, 1)).alias(f"m_{c}"), F.count(F.when(bad, 1)).alias(f"u_{c}")]
        counts = df.agg(*aggs)
        entries = [
            F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("missing"),
                     F.col(f"u_{c}").alias("unparseable"))
            for c in cols
        ]
        frames.append(counts.select(F.explode(F.array(*entries)).alias("e")).select(
            F.lit(feed).alias("feed"), "e.column_name",
            F.col("e.missing").cast("long").alias("missing"),
            F.col("e.unparseable").cast("long").alias("unparseable"),
        ))
    return _union(frames)


def quarantine_rows(feeds: RawFeeds) -> DataFrame:
    """Every raw row with an unparseable date or number: feed, column, value and the row as JSON."""
    frames = []
    for feed, cols in PARSED_COLUMNS.items():
        df = feeds.get(feed)
        present = {c: k for c, k in cols.items() if c in df.columns}
        if not present:
            continue
        flags = [
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"),
                     _value_state(df, c, k)[1].alias("bad"))
            for c, k in present.items()
        ]
        bad = [f["bad"] for f in flags]
        rows = df.where(reduce(lambda a, b: a | b, bad)).select(F.to_json(F.struct(*df.columns)).alias("row_json"),
                         F.explode(F.array(*flags)).alias("f"))
        frames.append(rows.where(F.col("f.bad")).select(
            F.lit(feed).alias("feed"), "f.column_name", "f.raw_value", "row_json"
        ))
    return _union(frames)
