"""Named queries on ordering, deliveries, stockout episodes and transfers between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import facts, forecast, reports, supply
from shelfwise.plans.model import CuratedData, RetailData
from shelfwise.plans.queries import publish


def open_order_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: orders not yet fully received, the units missing and the next expected date."""
    r = RetailData(spark, data_dir)
    return supply.open_order_position(r.purchase_orders, supply.clean_goods_receipts(r.feeds.goods_receipts))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: planned and realized lead time, on-time and in-full rates of complete orders."""
    r = RetailData(spark, data_dir)
    return supply.delivery_performance(r.purchase_orders, supply.clean_goods_receipts(r.feeds.goods_receipts))


def plan_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series the order in whole cases, net of open orders; writes the lines to order as proposals."""
    r = CuratedData(spark, data_dir)
    waiting = supply.open_order_position(r.purchase_orders, supply.clean_goods_receipts(r.feeds.goods_receipts))
    plan = supply.purchase_proposals(r.policy, waiting, r.products, r.feeds.case_packs, r.feeds.shelf_capacity)
    plan = publish(spark, data_dir, plan, "purchase_order_plan")
    publish(spark, data_dir, plan.where(F.col("order_qty") > 0), "purchase_order_proposals")
    return plan


def plan_store_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to move per SKU from overstocked stores to stores at stockout risk."""
    return supply.store_transfers(CuratedData(spark, data_dir).latest_segments)


def stockout_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of days without stock, per series, with its length."""
    r = RetailData(spark, data_dir)
    b = r.inventory_bounds
    stock = facts.stock_days(r.inventory_readings, b["lo"], b["hi"], r.inventory_extent.partitions)
    return reports.stockout_episodes(stock, b["hi"])


def forecast_backtest_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout WAPE, MAPE and bias of both forecasts, per store."""
    return forecast.store_scorecard(CuratedData(spark, data_dir).backtest)
