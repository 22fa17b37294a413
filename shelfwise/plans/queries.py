"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the six raw feeds (`<feed>.parquet`, `.csv` or `.json`).
Each function documents what it returns; the operators it composes live in
`shelfwise.operators`.  Queries that publish a table also write it under the
session's shared folder (`spark.checkpoint.dir`) and return what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import split_camel_case_category
from shelfwise.operators import cleaning, facts, forecast, policy, replenishment, reports, risk, series_forecast
from shelfwise.plans.model import CuratedData, RetailData
from shelfwise.sources import checks
from shelfwise.sources.feeds import read_feeds
from shelfwise.sources.sinks import read_table, tables_folder, write_table

K = ["store_id", "sku_id"]


def publish(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Overwrite table `name` of these feeds in the shared folder and return it as written."""
    path = f"{tables_folder(spark, data_dir)}/{name}"
    write_table(df, path)
    return read_table(spark, path).select(*df.columns)


# ------------------------------------------------------------ cleaning and checks

def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trading calendar, one row per date (first row wins)."""
    return RetailData(spark, data_dir).calendar


def clean_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized store master, one row per store (first listing wins)."""
    return RetailData(spark, data_dir).stores


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized catalog rows with normalized category keys, duplicates kept."""
    return RetailData(spark, data_dir).products


def clean_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized purchase orders, one row per order, lead times inferred."""
    return RetailData(spark, data_dir).purchase_orders


def validate_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows, missing required columns, parsed dates and whether it passes."""
    return checks.validate_raw_inputs(read_feeds(spark, data_dir, declared=False))


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and column: position, type as read, rows and non-NULL values."""
    return checks.profile_tables(read_feeds(spark, data_dir, declared=False))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparseable value counts per parsed column; writes the bad rows to a quarantine table."""
    feeds = read_feeds(spark, data_dir, declared=False)
    publish(spark, data_dir, checks.quarantine_rows(feeds), "quarantine_rows")
    return checks.quarantine_counts(feeds)


# ------------------------------------------------------------ curated tables

def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily store x SKU sales fact with revenue, margin, calendar flags and outlier flag."""
    return RetailData(spark, data_dir).fact_sales


def build_fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily store x SKU stock fact with forward-filled on-hand, stockouts and cover."""
    return RetailData(spark, data_dir).fact_inventory


def build_replenishment_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: demand mean and spread, lead time, service level, safety stock, reorder point, order qty."""
    return RetailData(spark, data_dir).replenishment_inputs


def demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: days, mean and sample deviation of units over the last 56 days (gaps as 0)."""
    r = RetailData(spark, data_dir)
    return replenishment.demand_stats(r.fact_sales, as_of=r.sales_max_date)


def lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: planning lead time and whether it is the series', global or default value."""
    r = RetailData(spark, data_dir)
    return replenishment.lead_times(r.sales_lines.select(*K).distinct(), r.purchase_orders)


def service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU of the sales fact: category key, target service level and its z value."""
    r = RetailData(spark, data_dir)
    return replenishment.service_levels(r.sales_lines.select("sku_id").distinct(), r.products)


def service_levels_split_camel_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """As service_levels, with camel-case categories split (HomeCare -> home_care)."""
    r = RetailData(spark, data_dir)
    products = cleaning.clean_products(r.feeds.products, split_camel_case_category)
    return replenishment.service_levels(r.sales_lines.select("sku_id").distinct(), products)


def replenishment_inputs_as_of(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Replenishment inputs as of a planning date (default: the last sales date).

    Sales after `as_of` and orders placed after it (or with no valid order date)
    are ignored; the demand window and the fact's grid end at `as_of`.
    """
    r = RetailData(spark, data_dir)
    lines = r.sales_lines
    m = F.lit(as_of).cast("date") if as_of is not None else r.sales_max_date
    lines = lines.where(F.col("date") <= m)
    fact = facts.fact_sales(lines, r.calendar, r.products, max_date=m)
    order_lines = cleaning.clean_purchase_order_lines(r.feeds.purchase_orders)
    known = order_lines.where(F.col("order_date") <= m)
    orders = cleaning.infer_lead_time(cleaning.dedup_purchase_orders(known))
    return replenishment.replenishment_inputs(fact, orders, r.products, as_of=m)


def daily_sales_drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per (date, series) with raw lines identical in every column counted once."""
    raw = read_feeds(spark, data_dir).sales_daily
    lines = cleaning.clean_sales_lines(raw.dropDuplicates())
    return facts.daily_sales(lines).select("date", *K, "units_sold")


# ------------------------------------------------------------ forecasting

def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """28-day holdout rows with seasonal-naive and pooled regression forecasts."""
    return CuratedData(spark, data_dir).backtest


def fit_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled calendar regression on the training period: intercept, three slopes, rows used."""
    r = CuratedData(spark, data_dir)
    train, _ = forecast.holdout_split(r.fact_sales, max_date=r.sales_max_date)
    return forecast.fit_regression(train)


def fit_demand_regression_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar regression fit separately per catalog category."""
    r = CuratedData(spark, data_dir)
    train, _ = forecast.holdout_split(r.fact_sales, max_date=r.sales_max_date)
    return forecast.fit_regression(r.with_product_category(train), ["category"])


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE and bias of both forecasts on the holdout."""
    return forecast.forecast_scorecard(CuratedData(spark, data_dir).backtest)


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression WAPE, MAPE and bias per SKU-prefix category, ranked."""
    return forecast.category_scorecard(CuratedData(spark, data_dir).backtest)


def category_scorecard_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression WAPE, MAPE and bias per catalog category, ranked."""
    r = CuratedData(spark, data_dir)
    return forecast.category_scorecard(r.with_product_category(r.backtest), F.col("category"))


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily chain totals of actual units and both forecasts over the holdout."""
    return forecast.actual_vs_forecast(CuratedData(spark, data_dir).backtest)


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin histogram of regression errors on the holdout."""
    return forecast.error_histogram(CuratedData(spark, data_dir).forecast_errors)


def error_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of regression errors on a 200-point grid."""
    return forecast.error_density(CuratedData(spark, data_dir).forecast_errors)


def seasonal_naive_use_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout naive forecast that may look back into training days."""
    r = CuratedData(spark, data_dir)
    bt = forecast.forecast_backtest(r.fact_sales, use_history=True, max_date=r.sales_max_date)
    return bt.select("date", *K, "units_sold", "forecast_naive")


def train_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout forecasts of a model per store and SKU, trained up to the cutoff, saved and loaded again."""
    r = CuratedData(spark, data_dir)
    train, valid = forecast.holdout_split(r.fact_sales, max_date=r.sales_max_date)
    folder = f"{tables_folder(spark, data_dir)}/series_forecast-{uuid.uuid4().hex}"
    model = series_forecast.train_series_forecast(train, folder)
    return model.predict(valid).select("date", *K, "units_sold", "forecast")


def forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive and regression forecasts for the 28 days after the last sales day; writes the table."""
    r = CuratedData(spark, data_dir)
    ahead = forecast.forward_forecast(r.fact_sales, r.calendar, max_date=r.sales_max_date)
    return publish(spark, data_dir, ahead, "forward_forecast")


# ------------------------------------------------------------ reports

def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units per day."""
    return reports.demand_trend(CuratedData(spark, data_dir).fact_sales)


def weekly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily units per series by weekday."""
    return reports.weekly_seasonality(CuratedData(spark, data_dir).fact_sales)


def promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily units per series with and without promotion."""
    return reports.promo_effect(CuratedData(spark, data_dir).fact_sales)


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily units per series on holidays and other days."""
    return reports.holiday_effect(CuratedData(spark, data_dir).fact_sales)


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten SKUs with the highest revenue."""
    return reports.top_skus(CuratedData(spark, data_dir).fact_sales)


def top_stockout_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten series with the most stockout days."""
    return reports.top_stockout_series(CuratedData(spark, data_dir).fact_inventory)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of daily units over the sales fact."""
    return reports.box_stats(CuratedData(spark, data_dir).fact_sales)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of daily units over the sales fact."""
    return reports.approx_box_stats(CuratedData(spark, data_dir).fact_sales)


def approx_sku_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of daily units per SKU."""
    return reports.approx_sku_demand_quantiles(CuratedData(spark, data_dir).fact_sales)


def approx_distinct_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of selling series per day."""
    return reports.approx_distinct_active_series(RetailData(spark, data_dir).sales_lines)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines, units and stores by load delay in days."""
    return reports.late_arrival_audit(RetailData(spark, data_dir).sales_lines)


def fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of true demand served, per store."""
    return reports.fill_rate(RetailData(spark, data_dir).sales_lines)


def lost_sales_true_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: units lost to stockouts from true demand, with the fill rate."""
    return reports.lost_sales_true_demand(RetailData(spark, data_dir).sales_lines)


def fill_rate_from_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store fill rate estimated from the stockout lost-sales proxy."""
    r = CuratedData(spark, data_dir)
    return reports.fill_rate_from_stockouts(r.fact_sales, r.segments)


def store_sku_day_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and stock per (date, series) with the series' replenishment inputs."""
    r = CuratedData(spark, data_dir)
    return reports.store_sku_day_mart(r.fact_sales, r.fact_inventory, r.replenishment_inputs)


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: region, units, revenue, stockout days and rate, fill rate."""
    r = CuratedData(spark, data_dir)
    return reports.store_scorecard(r.fact_sales, r.fact_inventory, r.stores, reports.fill_rate(r.sales_lines))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide units, revenue, fill rate, stockout rate and series at stockout risk."""
    r = CuratedData(spark, data_dir)
    return reports.executive_kpis(r.fact_sales, r.fact_inventory, r.sales_lines, r.latest_segments)


# ------------------------------------------------------------ risk

def risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily stock position classified by risk; writes the segmented table."""
    return publish(spark, data_dir, CuratedData(spark, data_dir).segments, "risk_segment")


def risk_segment_latest_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk positions on the latest inventory date: one current snapshot per series."""
    return CuratedData(spark, data_dir).latest_segments


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions per risk segment."""
    return risk.risk_distribution(CuratedData(spark, data_dir).segments)


def top_stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten stockout-risk positions with the least stock."""
    return risk.top_stockout_risk(CuratedData(spark, data_dir).segments)


def top_overstock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten overstock-risk positions with the most days on hand."""
    return risk.top_overstock_risk(CuratedData(spark, data_dir).segments)


def top_stockout_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two SKU-prefix categories with the highest stockout rate."""
    return CuratedData(spark, data_dir).top_categories


def category_stockout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stockout rate, lost-sales proxy and demand spread of the top stockout categories."""
    r = CuratedData(spark, data_dir)
    return risk.category_stockout_metrics(r.segments, r.top_categories)


def category_stockout_metrics_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same metrics for the two catalog categories with the highest stockout rate."""
    r = CuratedData(spark, data_dir)
    seg = r.with_product_category(r.segments)
    top = risk.top_stockout_categories(seg)
    metrics = risk.category_stockout_metrics(seg, top)
    return top.select("rank", "category").join(metrics, "category").select(
        "rank", "category", "stockout_rate", "lost_sales_proxy_units", "demand_volatility"
    )


def store_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stockout days per store within each top stockout category."""
    return CuratedData(spark, data_dir).store_contribution


def top_stores_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three stores with the most stockout days per top stockout category."""
    return risk.top_stores_per_category(CuratedData(spark, data_dir).store_contribution)


def store_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten stores with the most stockout days across the top categories."""
    return risk.store_concentration(CuratedData(spark, data_dir).store_contribution)


def investigation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One investigation record per top stockout category."""
    r = CuratedData(spark, data_dir)
    return risk.investigation_table(risk.category_stockout_metrics(r.segments, r.top_categories))


# ------------------------------------------------------------ policy

def current_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per planned series: latest stock date and units on hand."""
    r = CuratedData(spark, data_dir)
    return policy.current_inventory(r.replenishment_inputs, r.fact_inventory)


def sku_unit_price_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU realized unit price and the planning unit cost."""
    return policy.sku_unit_price_cost(CuratedData(spark, data_dir).fact_sales)


def sku_unit_cost_margin_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU unit price and a unit cost from the true margin ratio."""
    return policy.sku_unit_price_cost(CuratedData(spark, data_dir).fact_sales, margin_ratio=True)


def reorder_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series order-up-to policy with price and cost."""
    return CuratedData(spark, data_dir).policy


def constrain_order_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy order quantities after MOQ and shelf-life constraints."""
    r = CuratedData(spark, data_dir)
    return policy.constrain_order(r.policy, r.products)


def policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series projected 30-day impact of the policy."""
    return CuratedData(spark, data_dir).impact


def replenishment_planner_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: stock, reorder point, order, current risk and 28-day forecast demand."""
    r = CuratedData(spark, data_dir)
    latest = r.latest_segments.select(*K, "risk_segment")
    ahead = forecast.forward_forecast(r.fact_sales, r.calendar, max_date=r.sales_max_date).groupBy(*K).agg(
        F.sum("forecast_reg").alias("forecast_28d")
    )
    p = r.policy.select(*K, "on_hand_units", "reorder_point", "recommended_order_qty")
    out = p.join(latest, K, "left").join(ahead, K, "left")
    below = F.coalesce(F.col("on_hand_units") < F.col("reorder_point"), F.lit(False))
    return out.select(*K, "on_hand_units", "reorder_point", "recommended_order_qty", "risk_segment",
                      "forecast_28d", below.alias("below_reorder_point"))
