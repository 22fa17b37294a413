"""Dense daily store x SKU fact tables.

Plan shape (the same for sales and stock):

1. Raw lines are hash-partitioned by series once (`by_series`), into so many
   partitions that the size of one doesn't grow with the feed (`grid_extent`).
2. There they are reduced to one row per (series, date) with a grouped aggregate.
3. The gap-free grid is built inside that partitioning: each daily row looks
   up the series' next date and is exploded over the days up to it.  No join,
   no second scan and no second shuffle of fact-sized data.
4. Per-series windows (outlier quartiles, forward fill) reuse the same
   partitioning: they only sort within partitions.

Dimension joins (calendar by date, catalog by SKU) are left to Spark's size
checks: both tables are bounded (days in the calendar, SKUs in the catalog)
and are broadcast under `spark.sql.autoBroadcastJoinThreshold`, with a
sort-merge join as the fallback beyond it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import rnd
from shelfwise.operators import SERIES
from shelfwise.operators.common import fetch_scalars
from shelfwise.operators.cleaning import first_product_per_sku, trailing_window

K = list(SERIES)
#: Rows of a daily grid in one partition.  Sorts and windows then need some 300 MB a task.
PARTITION_ROWS = 500_000


class GridExtent(NamedTuple):
    """First and last day of a daily grid, and the number of partitions it is dealt to."""

    lo: _dt.date | None
    hi: _dt.date | None
    partitions: int

    @property
    def bounds(self) -> dict[str, Column]:
        """Both days as literals."""
        return {"lo": F.lit(self.lo).cast("date"), "hi": F.lit(self.hi).cast("date")}


def grid_extent(lines: DataFrame) -> GridExtent:
    """Extent of the grid over `lines` (one row or more per series and day), from one scan.

    Feeds are small before the grid fills their gaps, and compress well, so
    Spark's own choice by bytes would leave too many rows to a task.
    """
    found = lines.agg(
        F.min("date").alias("lo"), F.max("date").alias("hi"), F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(F.xxhash64(*K)).alias("series"),
    ).first()
    days = 0 if found["lo"] is None else (found["hi"] - found["lo"]).days + 1
    rows = max(found["lines"], found["series"] * days)
    return GridExtent(found["lo"], found["hi"], max(lines.sparkSession.sparkContext.defaultParallelism, -(-rows // PARTITION_ROWS)))


def by_series(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition by series so per-series windows and grids need no further shuffle."""
    return df.repartition(partitions, *K) if partitions else df.repartition(*K)


def _as_date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


def complete_daily_grid(
    daily: DataFrame,
    value_cols: Sequence[str],
    min_date: _dt.date | str | Column | None = None,
    max_date: _dt.date | str | Column | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Give every observed series one row per day from `min_date` to `max_date`.

    `daily` holds at most one row per (store_id, sku_id, date), ideally
    partitioned by series.  Missing bounds default to the earliest and latest
    date of `source` (default `daily`), fetched once as literals: pass the raw
    lines as `source` so the bounds come from one scan of the date column
    instead of re-running the daily aggregation.
    Added rows carry NULL values; with explicit bounds, rows outside them drop.
    """
    if isinstance(min_date, (str, _dt.date)) and isinstance(max_date, (str, _dt.date)):
        if str(min_date) > str(max_date):
            raise ValueError(f"grid bounds reversed: {min_date} > {max_date}")
    src = daily if source is None else source
    if min_date is None or max_date is None:
        found = fetch_scalars(src, lo=F.min("date"), hi=F.max("date"))
    lo = found["lo"] if min_date is None else _as_date(min_date)
    hi = found["hi"] if max_date is None else _as_date(max_date)
    # Each row stands for its own day and the missing ones up to the next row;
    # a series' first row also for those before it, back to the lower bound.
    w = Window.partitionBy(*K).orderBy("date")
    start = F.greatest(lo, F.when(F.lag("date").over(w).isNotNull(), F.col("date")))
    end = F.least(hi, F.date_sub(F.lead("date").over(w), 1))
    spans = daily.select(*K, "date", *value_cols, start.alias("_start"), end.alias("_end"))
    # sequence() counts down for reversed bounds; guard so such a span is empty.
    days = F.explode(F.when(F.col("_start") <= F.col("_end"), F.sequence("_start", "_end")))
    grid = spans.select(*K, days.alias("_day"), "date", *value_cols)
    at_day = F.col("_day") == F.col("date")
    return grid.select(*K, F.col("_day").alias("date"), *[F.when(at_day, F.col(c)).alias(c) for c in value_cols])


def daily_sales(lines: DataFrame) -> DataFrame:
    """Units per (series, date): every line counts, copies included; missing units count 0."""
    return lines.groupBy(*K, "date").agg(
        F.sum(F.coalesce(F.col("units_sold"), F.lit(0.0))).alias("units_sold")
    )


def flag_outliers_iqr(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    flag_col: str = "outlier_flag",
    k: float = 1.5,
) -> DataFrame:
    """Flag values strictly outside [Q1 - k*IQR, Q3 + k*IQR] of their group.

    Quartiles interpolate linearly between order statistics over the group's
    non-NULL values.  NULL values are never flagged.  Exact percentiles keep a
    group's distinct values in memory: right for one series, not for one
    unbounded group.
    """
    w = Window.partitionBy(*group_cols)
    q = F.percentile(F.col(value_col), F.array(F.lit(0.25), F.lit(0.75))).over(w)
    v = F.col(value_col)
    with_q = df.withColumn("_q", q)
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    outside = (v < q1 - F.lit(k) * iqr) | (v > q3 + F.lit(k) * iqr)
    return with_q.withColumn(flag_col, F.coalesce(outside, F.lit(False))).drop("_q")


FACT_SALES_COLUMNS = (
    "date", "store_id", "sku_id", "units_sold", "revenue", "margin_proxy",
    "promo_flag", "holiday_flag", "day_of_week", "outlier_flag",
)


def enrich_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add weekday, promo and holiday flags by date; dates missing from the calendar get 0."""
    cal = calendar.where(F.col("date").isNotNull()).select(
        "date", "day_of_week", "promo_flag", "holiday_flag"
    )
    out = df.join(cal, "date", "left")
    return out.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)) for c in ("day_of_week", "promo_flag", "holiday_flag")}
    )


def price_sales(df: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and margin from the SKU's first catalog row; missing price or cost counts 0.

    Both are rounded half to even at 3 decimals and NULL where units are NULL.
    """
    prices = first_product_per_sku(products).select(
        "sku_id",
        F.coalesce(F.col("price"), F.lit(0.0)).alias("_price"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("_cost"),
    )
    out = df.join(prices, "sku_id", "left")
    price = F.coalesce(F.col("_price"), F.lit(0.0))
    cost = F.coalesce(F.col("_cost"), F.lit(0.0))
    u = F.col("units_sold")
    return out.withColumns(
        {"revenue": rnd(u * price, 3), "margin_proxy": rnd(u * (price - cost), 3)}
    ).drop("_price", "_cost")


def fact_sales(
    lines: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    min_date=None,
    max_date=None,
    partitions: int | None = None,
) -> DataFrame:
    """Dense daily sales fact: one row per observed series and day of the sales range.

    `lines` are cleaned sales lines (`clean_sales_lines`), `calendar` the cleaned
    calendar and `products` the cleaned catalog.  Gap days keep NULL units,
    revenue and margin.  Output is partitioned by series.  Pass date bounds and
    `partitions` of a known `grid_extent` to save the job that finds them.
    """
    if partitions is None:
        partitions = grid_extent(lines).partitions
    daily = daily_sales(by_series(lines.select(*K, "date", "units_sold"), partitions))
    return _fact_sales(daily, calendar, products, min_date, max_date, source=lines)


def fact_sales_from_daily(
    daily: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    min_date=None,
    max_date=None,
    source: DataFrame | None = None,
) -> DataFrame:
    """The sales fact from daily units (one row per series and day with a line).

    Grid bounds default to the earliest and latest date of `source` (default
    `daily`).  Used directly by incremental refreshes that keep daily units.
    """
    by = by_series(daily.select(*K, "date", "units_sold"), grid_extent(daily).partitions)
    return _fact_sales(by, calendar, products, min_date, max_date, source)


def _fact_sales(daily: DataFrame, calendar: DataFrame, products: DataFrame, min_date, max_date, source: DataFrame | None) -> DataFrame:
    grid = complete_daily_grid(daily, ["units_sold"], min_date, max_date, source=source)
    out = price_sales(enrich_calendar(grid, calendar), products)
    out = flag_outliers_iqr(out, K, "units_sold")
    return out.select(*FACT_SALES_COLUMNS)


def daily_snapshot(readings: DataFrame) -> DataFrame:
    """The last stock reading per (series, date) by `_seq`, kept even when its value is NULL."""
    return readings.groupBy(*K, "date").agg(
        F.max_by(F.col("on_hand_close"), F.col("_seq")).alias("on_hand_close")
    )


def forward_fill_on_hand(df: DataFrame) -> DataFrame:
    """`on_hand_units` = latest non-NULL close at or before each date; 0 before the first."""
    w = Window.partitionBy(*K).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.col("on_hand_close"), ignorenulls=True).over(w)
    return df.withColumn("on_hand_units", F.coalesce(last, F.lit(0.0)))


def stockout_flag(df: DataFrame) -> DataFrame:
    """1 when on-hand is exactly 0; negative stock is not a stockout."""
    return df.withColumn("stockout_flag", (F.col("on_hand_units") == 0).cast("int"))


def recent_avg_demand(lines: DataFrame, days: int = 28, as_of: Column | None = None) -> DataFrame:
    """Mean units per raw sales line over the last `days` days of the sales feed, by series.

    Copies count and missing units count 0.  The window ends at the table-wide
    latest sales date, the same for every series.
    """
    recent = trailing_window(lines, days, as_of)
    return recent.groupBy(*K).agg(
        F.avg(F.coalesce(F.col("units_sold"), F.lit(0.0))).alias("avg_daily_demand_4w")
    )


def days_of_cover(inventory: DataFrame, demand: DataFrame) -> DataFrame:
    """On-hand / recent demand, 3 decimals; 0 when demand is missing or not above 0."""
    out = inventory.join(demand, K, "left")
    d = F.col("avg_daily_demand_4w")
    cover = F.when(d > 0, rnd(F.col("on_hand_units") / d, 3)).otherwise(F.lit(0.0))
    return out.withColumn("days_of_cover", cover).drop("avg_daily_demand_4w")


def stock_days(readings: DataFrame, min_date=None, max_date=None, partitions: int | None = None) -> DataFrame:
    """Every series' stock on every day: `on_hand_close` as read that day, units on hand, stockout flag."""
    if partitions is None:
        partitions = grid_extent(readings).partitions
    snap = daily_snapshot(by_series(readings.select(*K, "date", "on_hand_close", "_seq"), partitions))
    grid = complete_daily_grid(snap, ["on_hand_close"], min_date, max_date, source=readings)
    return stockout_flag(forward_fill_on_hand(grid))


FACT_INVENTORY_COLUMNS = (
    "date", "store_id", "sku_id", "on_hand_units", "stockout_flag", "days_of_cover",
)


def fact_inventory(
    readings: DataFrame,
    lines: DataFrame,
    cover_days: int = 28,
    min_date=None,
    max_date=None,
    sales_max_date: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Dense daily stock fact over the stock feed's own date range.

    `readings` are cleaned stock readings, `lines` cleaned sales lines (for the
    days-of-cover demand).  Pass the known date bounds and `partitions` to save
    the jobs that would fetch them.  Output is partitioned by series.
    """
    out = days_of_cover(stock_days(readings, min_date, max_date, partitions), recent_avg_demand(lines, cover_days, as_of=sales_max_date))
    return out.select(*FACT_INVENTORY_COLUMNS)
