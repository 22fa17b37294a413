"""Demand, service and store reports over the curated tables and raw lines.

Aggregates here combine map-side before shuffling, so a hot key (the staple
SKU, one busy store) is reduced in every task first.  Money totals are summed
exactly as 3-decimal decimals, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parse import utc_date
from shelfwise.operators import SERIES
from shelfwise.operators.common import attach_row
from shelfwise.operators.facts import by_series, grid_extent
from shelfwise.operators.forecast import rank_rows
from shelfwise.operators.risk import STOCKOUT_RISK

K = list(SERIES)


def exact_sum(c: Column, scale: int = 3) -> Column:
    """Sum of values carrying at most `scale` decimals, exact and order-independent."""
    return F.sum(c.cast(f"decimal(28,{scale})")).cast("double")


def demand_trend(fact_sales: DataFrame) -> DataFrame:
    """Total units per date over all series; an all-NULL day is 0."""
    return fact_sales.groupBy("date").agg(F.coalesce(F.sum("units_sold"), F.lit(0.0)).alias("units_sold"))


def mean_units_by(fact_sales: DataFrame, column: str) -> DataFrame:
    """Mean of non-NULL daily units per value of `column` (gap days skipped)."""
    return fact_sales.groupBy(column).agg(F.avg("units_sold").alias("units_sold"))


def weekly_seasonality(fact_sales: DataFrame) -> DataFrame:
    """Mean daily units per series by weekday (0 = Monday)."""
    return mean_units_by(fact_sales, "day_of_week")


def promo_effect(fact_sales: DataFrame) -> DataFrame:
    """Mean daily units per series on promotion days versus other days."""
    return mean_units_by(fact_sales, "promo_flag")


def holiday_effect(fact_sales: DataFrame) -> DataFrame:
    """Mean daily units per series on public holidays versus other days."""
    return mean_units_by(fact_sales, "holiday_flag")


def top_skus(fact_sales: DataFrame, n: int = 10) -> DataFrame:
    """SKUs with the highest revenue, with their units; ties by SKU ID."""
    per = fact_sales.groupBy("sku_id").agg(
        F.coalesce(F.sum("units_sold"), F.lit(0.0)).alias("units_sold"),
        F.coalesce(exact_sum(F.col("revenue")), F.lit(0.0)).alias("revenue"),
    )
    order = [F.col("revenue").desc(), F.col("sku_id").asc()]
    return rank_rows(per.orderBy(*order).limit(n), order).select("rank", "sku_id", "units_sold", "revenue")


def top_stockout_series(fact_inventory: DataFrame, n: int = 10) -> DataFrame:
    """Series with the most stockout days; ties by store, then SKU."""
    per = fact_inventory.groupBy(*K).agg(F.sum("stockout_flag").cast("long").alias("stockout_days"))
    order = [F.col("stockout_days").desc(), F.col("store_id").asc(), F.col("sku_id").asc()]
    return rank_rows(per.orderBy(*order).limit(n), order).select("rank", *K, "stockout_days")


def box_stats(values: DataFrame, column: str = "units_sold", k: float = 1.5) -> DataFrame:
    """Box-plot numbers over all non-NULL values: quartiles, whiskers, outlier count.

    Quartiles interpolate linearly.  Whiskers are the furthest values within
    k * IQR of the quartiles.  Values are grouped first (value, multiplicity);
    the exact weighted percentile then holds only distinct values, which suits
    whole-number units; use `approx_box_stats` for continuous data.
    """
    v = F.col(column)
    hist = values.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("m"))
    quart = hist.agg(
        F.sum("m").alias("n"),
        F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("m")).alias("q"),
    ).select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - F.lit(k) * F.col("iqr")
    hi = F.col("q3") + F.lit(k) * F.col("iqr")
    x = F.col("v")
    tails = attach_row(hist, quart).agg(
        F.min(F.when(x >= lo, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi, x)).alias("upper_whisker"),
        F.sum(F.when((x < lo) | (x > hi), F.col("m")).otherwise(F.lit(0))).alias("outliers"),
    )
    return attach_row(quart, tails).select(
        "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.when(F.col("n") > 0, F.coalesce(F.col("outliers"), F.lit(0))).cast("long").alias("outliers"),
    )


def approx_box_stats(values: DataFrame, column: str = "units_sold", accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles with bounded rank error (about n / accuracy) and the exact count.

    Each returned quartile is a value of the input.  Uses a mergeable sketch,
    so the memory per task is fixed whatever the data size.
    """
    v = F.col(column)
    agg = values.where(v.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    q = F.col("q")
    return agg.select(
        "n", q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"), (q[2] - q[0]).alias("iqr")
    )


def approx_sku_demand_quantiles(fact_sales: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per SKU approximate p50, p90 and p99 of daily units per store, with the exact count."""
    v = F.col("units_sold")
    agg = fact_sales.where(v.isNotNull()).groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    q = F.col("q")
    return agg.select("sku_id", "n", q[0].alias("p50"), q[1].alias("p90"), q[2].alias("p99"))


def approx_distinct_active_series(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, the approximate number of series with any units sold (HyperLogLog++).

    Copies never add: the sketch counts distinct series.  Days whose lines all
    have no units are 0.
    """
    active = F.when(F.col("units_sold") > 0, F.struct(*K))
    return lines.groupBy("date").agg(F.approx_count_distinct(active, rsd).alias("active_series"))


def late_arrival_audit(lines: DataFrame) -> DataFrame:
    """Lines, units and stores by days between sales day and load day (UTC)."""
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col("date")).alias("lag_days")
    return lines.groupBy(lag).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.coalesce(F.col("units_sold"), F.lit(0.0))), F.lit(0.0)).alias("units_sold"),
        F.countDistinct("store_id").alias("stores"),
    )


def _served_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("units_sold").isNotNull() & F.col("true_demand_units").isNotNull())


def fill_rate(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Share of true demand served: sum(units) / sum(true demand) per group.

    Only lines where both numbers parse count; every such line counts, copies
    included.  NULL when true demand sums to 0.
    """
    by = ["store_id"] if by is None else by
    agg = _served_lines(lines).groupBy(*by).agg(
        F.sum("units_sold").alias("units_sold"), F.sum("true_demand_units").alias("true_demand_units")
    )
    return agg.withColumn("fill_rate", F.try_divide(F.col("units_sold"), F.col("true_demand_units")))


def lost_sales_true_demand(lines: DataFrame) -> DataFrame:
    """Per series: units sold, true demand, units lost to stockouts and the fill rate."""
    u, t = F.col("units_sold"), F.col("true_demand_units")
    agg = _served_lines(lines).groupBy(*K).agg(
        F.sum(u).alias("units_sold"),
        F.sum(t).alias("true_demand_units"),
        F.sum(F.greatest(t - u, F.lit(0.0))).alias("lost_units"),
    )
    return agg.withColumn("fill_rate", F.try_divide(F.col("units_sold"), F.col("true_demand_units")))


def fill_rate_from_stockouts(fact_sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Per store: units / (units + stockout lost-sales proxy), for feeds without true demand."""
    sold = fact_sales.groupBy("store_id").agg(F.sum("units_sold").alias("units_sold"))
    lost = segments.groupBy("store_id").agg(F.sum("lost_sales_units").alias("lost_units"))
    j = sold.join(lost, "store_id", "full_outer")
    u = F.coalesce(F.col("units_sold"), F.lit(0.0))
    lu = F.coalesce(F.col("lost_units"), F.lit(0.0))
    return j.select("store_id", u.alias("units_sold"), lu.alias("lost_units"),
                    F.try_divide(u, u + lu).alias("fill_rate"))


def store_sku_day_mart(fact_sales: DataFrame, fact_inventory: DataFrame, inputs: DataFrame) -> DataFrame:
    """Sales and stock per (date, series), plus series-level inputs, each key once.

    The two facts are merged with a union and a grouped aggregate on the full
    key instead of a full outer join.  Both are dealt by series, into more
    partitions the longer they are; series-level inputs join there.
    """
    s_cols = ("units_sold", "revenue")
    i_cols = ("on_hand_units", "stockout_flag", "days_of_cover")
    sales = fact_sales.select(
        *K, "date", *s_cols, *[F.lit(None).cast(t).alias(c) for c, t in
                                (("on_hand_units", "double"), ("stockout_flag", "int"), ("days_of_cover", "double"))],
    )
    stock = fact_inventory.select(
        *K, "date", *[F.lit(None).cast("double").alias(c) for c in s_cols], *i_cols,
    )
    both = sales.unionByName(stock)
    merged = by_series(both, grid_extent(both).partitions).groupBy(*K, "date").agg(
        *[F.max(c).alias(c) for c in (*s_cols, *i_cols)]
    )
    series = inputs.select(*K, "avg_daily_demand", "reorder_point", "safety_stock", "recommended_order_qty")
    return merged.join(series, K, "left").select(
        "date", *K, *s_cols, *i_cols, "avg_daily_demand", "reorder_point", "safety_stock",
        "recommended_order_qty",
    )


def store_scorecard(fact_sales: DataFrame, fact_inventory: DataFrame, stores: DataFrame,
                    store_fill_rate: DataFrame) -> DataFrame:
    """Per store: region, units, revenue, stockout days and rate, and fill rate."""
    sold = fact_sales.groupBy("store_id").agg(
        F.sum("units_sold").alias("units_sold"), exact_sum(F.col("revenue")).alias("revenue")
    )
    stock = fact_inventory.groupBy("store_id").agg(
        F.sum("stockout_flag").cast("long").alias("stockout_days"),
        F.avg("stockout_flag").alias("stockout_rate"),
    )
    j = sold.join(stock, "store_id", "full_outer")
    j = j.join(stores.select("store_id", "region"), "store_id", "left")
    j = j.join(store_fill_rate.select("store_id", "fill_rate"), "store_id", "left")
    return j.select("store_id", "region", "units_sold", "revenue", "stockout_days", "stockout_rate", "fill_rate")


def executive_kpis(fact_sales: DataFrame, fact_inventory: DataFrame, lines: DataFrame,
                   latest_segments: DataFrame) -> DataFrame:
    """Five chain-wide headline figures as (metric, value) rows.

    `latest_segments` are the risk positions on the latest stock date.
    """
    sales = fact_sales.agg(
        F.sum("units_sold").cast("double").alias("total_units_sold"),
        exact_sum(F.col("revenue")).alias("total_revenue"),
    ).unpivot([], ["total_units_sold", "total_revenue"], "metric", "value")
    served = _served_lines(lines).agg(
        F.lit("fill_rate").alias("metric"),
        F.try_divide(F.sum("units_sold"), F.sum("true_demand_units")).alias("value"),
    )
    stock = fact_inventory.agg(
        F.lit("stockout_rate").alias("metric"), F.avg("stockout_flag").alias("value")
    )
    at_risk = latest_segments.agg(
        F.lit("series_at_stockout_risk").alias("metric"),
        F.count(F.when(F.col("risk_segment") == STOCKOUT_RISK, F.lit(1))).cast("double").alias("value"),
    )
    return sales.unionByName(served).unionByName(stock).unionByName(at_risk)


def stockout_episodes(stock: DataFrame, last_day: Column) -> DataFrame:
    """Each unbroken run of stockout days per series, from `facts.stock_days`.

    `unread_days` lie before the series' first reading, where zero stock is only
    assumed; an episode that reaches `last_day` is ongoing.
    """
    series = Window.partitionBy(*K)
    first_read = F.min(F.when(F.col("on_hand_close").isNotNull(), F.col("date"))).over(series)
    unread = F.coalesce(F.col("date") < first_read, F.lit(True))
    out = stock.select(*K, "date", "stockout_flag", unread.alias("unread")).where("stockout_flag = 1")
    # Day minus rank stays the same as long as no day is missing.
    run = F.date_sub("date", F.row_number().over(series.orderBy("date")))
    return out.withColumn("run", run).groupBy(*K, "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"), F.count_if("unread").alias("unread_days"),
        (F.max("date") == last_day).alias("ongoing"),
    ).drop("run")
