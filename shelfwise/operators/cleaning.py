"""Cleaning of the raw feeds: typed columns, standardized keys, first-row dedup.

"First row" always means lowest `_seq`, computed with `min_by` in a grouped
aggregate.  That aggregate combines map-side before it shuffles, so a key that
holds a large share of the rows (or a burst of re-sent copies) is reduced in
every task before it reaches one reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parse import nan_to_null, parse_date, parse_number, parse_truncated_int
from shelfwise.functions.text import normalize_category, standardize_id, strip_ws
from shelfwise.operators import SERIES


def first_by_seq(df: DataFrame, keys: Sequence[str], seq: str = "_seq") -> DataFrame:
    """One row per key (NULL keys form one group): the row with the lowest `seq`."""
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*values), F.col(seq)).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in values])


def stripped(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip the given text columns once, in their own projection.

    Parsers read a stripped value several times (shape checks, then the
    cast); stripping first keeps that work to one pass per value, because the
    optimizer does not inline an expensive expression that is used repeatedly.
    """
    present = [c for c in columns if c in df.columns and dict(df.dtypes)[c] == "string"]
    return df.withColumns({c: strip_ws(F.col(c)) for c in present})


def _number(df: DataFrame, name: str, is_stripped: bool = False) -> Column:
    """Parse a column that may arrive as text or as a number; NaN -> NULL."""
    dtype = dict(df.dtypes).get(name)
    if dtype == "string":
        return parse_number(F.col(name), is_stripped)
    return nan_to_null(F.col(name).try_cast("double"))


def clean_calendar(raw: DataFrame) -> DataFrame:
    """One typed row per calendar date; the lowest-`_seq` row wins a repeated date.

    Weekday and flags are decimal text truncated toward zero; anything
    unparseable is 0.  Values are taken as given, never recomputed from the date.
    Rows whose date does not parse collapse into one row with a NULL date.
    """
    raw = stripped(raw, ["date", "day_of_week", "is_weekend", "promo_flag", "holiday_flag"])
    typed = raw.select(
        parse_date(F.col("date"), is_stripped=True).alias("date"),
        parse_truncated_int(F.col("day_of_week"), is_stripped=True).alias("day_of_week"),
        parse_truncated_int(F.col("is_weekend"), is_stripped=True).alias("is_weekend"),
        parse_truncated_int(F.col("promo_flag"), is_stripped=True).alias("promo_flag"),
        parse_truncated_int(F.col("holiday_flag"), is_stripped=True).alias("holiday_flag"),
        F.col("_seq"),
    )
    return first_by_seq(typed, ["date"]).select(
        "date", "day_of_week", "is_weekend", "promo_flag", "holiday_flag"
    )


def clean_stores(raw: DataFrame) -> DataFrame:
    """One row per standardized store ID (first listing wins).

    ID, region and size are stripped and upper-cased; city tier is a decimal number.
    """
    typed = raw.select(
        standardize_id(F.col("store_id")).alias("store_id"),
        F.upper(strip_ws(F.col("region"))).alias("region"),
        parse_number(F.col("city_tier")).alias("city_tier"),
        F.upper(strip_ws(F.col("store_size"))).alias("store_size"),
        F.col("_seq"),
    )
    return first_by_seq(typed, ["store_id"]).select(
        "store_id", "region", "city_tier", "store_size"
    )


def clean_products(
    raw: DataFrame, category_key: Callable[[Column], Column] = normalize_category
) -> DataFrame:
    """Standardize the catalog row by row; duplicates are kept with their `_seq`.

    `category_key` turns the raw label into a lookup key (default:
    `normalize_category`, which does not split camel case).
    """
    return raw.select(
        standardize_id(F.col("sku_id")).alias("sku_id"),
        category_key(F.col("category")).alias("category"),
        _number(raw, "price").alias("price"),
        _number(raw, "cost").alias("cost"),
        _number(raw, "shelf_life_days").alias("shelf_life_days"),
        _number(raw, "moq_units").alias("moq_units"),
        F.col("_seq"),
    )


def first_product_per_sku(products: DataFrame) -> DataFrame:
    """The lowest-`_seq` catalog row of every SKU (later listings are ignored)."""
    return first_by_seq(products.where(F.col("sku_id").isNotNull()), ["sku_id"]).drop("_seq")


PO_FALLBACK_KEY = ("store_id", "sku_id", "order_date", "expected_receipt_date", "order_qty")


def clean_purchase_order_lines(raw: DataFrame) -> DataFrame:
    """Typed, standardized purchase-order lines, one per raw line, with `_seq`."""
    raw = stripped(raw, ["order_date", "expected_receipt_date", "order_qty", "lead_time_days"])
    return raw.select(
        standardize_id(F.col("po_id")).alias("po_id"),
        parse_date(F.col("order_date"), is_stripped=True).alias("order_date"),
        standardize_id(F.col("store_id")).alias("store_id"),
        standardize_id(F.col("sku_id")).alias("sku_id"),
        parse_number(F.col("order_qty"), is_stripped=True).alias("order_qty"),
        parse_number(F.col("lead_time_days"), is_stripped=True).alias("lead_time_days"),
        parse_date(F.col("expected_receipt_date"), is_stripped=True).alias("expected_receipt_date"),
        F.col("_seq"),
    )


def dedup_purchase_orders(lines: DataFrame) -> DataFrame:
    """One row per order: per non-NULL `po_id`, else per fallback key; lowest `_seq` wins.

    The key columns are NULL for the branch that does not apply, so one grouped
    aggregate handles both kinds of lines (NULLs compare equal in grouping).
    """
    has_id = F.col("po_id").isNotNull()
    keyed = lines.select(
        "*",
        *[F.when(~has_id, F.col(c)).alias(f"_k_{c}") for c in PO_FALLBACK_KEY],
    )
    keys = ["po_id", *[f"_k_{c}" for c in PO_FALLBACK_KEY]]
    return first_by_seq(keyed, keys).select(*lines.columns)


def infer_lead_time(orders: DataFrame) -> DataFrame:
    """Fill a missing lead time with receipt date minus order date, in days."""
    inferred = F.datediff(F.col("expected_receipt_date"), F.col("order_date")).cast("double")
    return orders.withColumn("lead_time_days", F.coalesce(F.col("lead_time_days"), inferred))


PO_COLUMNS = (
    "po_id", "order_date", "store_id", "sku_id", "order_qty", "lead_time_days",
    "expected_receipt_date",
)


def clean_purchase_orders(raw: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Standardized order lines, one row per order, lead times inferred from dates."""
    out = infer_lead_time(dedup_purchase_orders(clean_purchase_order_lines(raw)))
    return out.select(*PO_COLUMNS, *(["_seq"] if keep_seq else []))


def clean_sales_lines(raw: DataFrame) -> DataFrame:
    """Typed sales lines with standardized series keys; lines without a valid date drop."""
    raw = stripped(raw, ["date", "units_sold", "true_demand_units"])
    return raw.select(
        parse_date(F.col("date"), is_stripped=True).alias("date"),
        standardize_id(F.col("store_id")).alias("store_id"),
        standardize_id(F.col("sku_id")).alias("sku_id"),
        parse_number(F.col("units_sold"), is_stripped=True).alias("units_sold"),
        parse_number(F.col("true_demand_units"), is_stripped=True).alias("true_demand_units"),
        F.col("loaded_at"),
    ).where(F.col("date").isNotNull())


def clean_inventory_readings(raw: DataFrame) -> DataFrame:
    """Typed stock readings with standardized series keys; readings without a valid date drop."""
    raw = stripped(raw, ["date", "on_hand_close"])
    return raw.select(
        parse_date(F.col("date"), is_stripped=True).alias("date"),
        standardize_id(F.col("store_id")).alias("store_id"),
        standardize_id(F.col("sku_id")).alias("sku_id"),
        _number(raw, "on_hand_close", is_stripped=True).alias("on_hand_close"),
        F.col("_seq"),
    ).where(F.col("date").isNotNull())


def trailing_window(df: DataFrame, days: int, as_of: Column | None = None) -> DataFrame:
    """Rows dated in [M - (days - 1), M], M the table-wide latest date unless `as_of` is given.

    M is one value for the whole table, not per series.
    """
    from shelfwise.operators.common import fetch_scalars

    m = as_of if as_of is not None else fetch_scalars(df, m=F.max("date"))["m"]
    return df.where(F.col("date").between(F.date_sub(m, days - 1), m))


__all__ = [
    "SERIES",
    "clean_calendar",
    "clean_stores",
    "clean_products",
    "first_product_per_sku",
    "clean_purchase_order_lines",
    "dedup_purchase_orders",
    "infer_lead_time",
    "clean_purchase_orders",
    "clean_sales_lines",
    "clean_inventory_readings",
    "first_by_seq",
    "trailing_window",
]
