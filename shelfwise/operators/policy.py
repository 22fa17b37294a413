"""The order-up-to reorder policy and its projected 30-day impact.

All of it is column arithmetic on one row per series plus SKU-level price and
cost; nothing is simulated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import normal_quantile
from shelfwise.operators import SERIES
from shelfwise.operators.cleaning import first_product_per_sku
from shelfwise.operators.replenishment import reorder_point, safety_stock

K = list(SERIES)
ORDER_UP_TO_DAYS = 30
IMPACT_HORIZON_DAYS = 30
SERVICE_LEVEL_CLAMP = (0.5, 0.999)
BEST_CASE, WORST_CASE = 1.2, 0.8


def current_inventory(series: DataFrame, fact_inventory: DataFrame) -> DataFrame:
    """On-hand at each series' latest stock date; NULL for series without stock rows."""
    latest = fact_inventory.groupBy(*K).agg(
        F.max("date").alias("as_of_date"),
        F.max_by(F.col("on_hand_units"), F.col("date")).alias("on_hand_units"),
    )
    return series.select(*K).join(latest, K, "left")


def sku_unit_price_cost(fact_sales: DataFrame, margin_ratio: bool = False) -> DataFrame:
    """Realized unit price per SKU and a unit cost derived from it.

    unit_price = unweighted mean of revenue / units over rows with units > 0.
    By default unit_cost = unit_price * (1 - mean margin_proxy): the margin is
    a currency amount used as a ratio, so the cost is often negative.  With
    `margin_ratio`, unit_cost = unit_price * (1 - sum(margin) / sum(revenue)),
    a true margin ratio (sums taken exactly on the 3-decimal amounts).
    """
    u, rev, mar = F.col("units_sold"), F.col("revenue"), F.col("margin_proxy")
    price = F.avg(F.when(u > 0, rev / u)).alias("unit_price")
    if not margin_ratio:
        agg = fact_sales.groupBy("sku_id").agg(price, F.avg(mar).alias("_m"))
        cost = F.col("unit_price") * (F.lit(1.0) - F.col("_m"))
    else:
        both = rev.isNotNull() & mar.isNotNull()
        exact = lambda c: F.sum(F.when(both, c.cast("decimal(28,3)"))).cast("double")
        agg = fact_sales.groupBy("sku_id").agg(price, exact(mar).alias("_sm"), exact(rev).alias("_sr"))
        cost = F.col("unit_price") * (F.lit(1.0) - F.try_divide(F.col("_sm"), F.col("_sr")))
    return agg.select("sku_id", "unit_price", cost.alias("unit_cost"))


POLICY_COLUMNS = (
    "store_id", "sku_id", "avg_daily_demand", "demand_std_dev", "lead_time_days",
    "service_level_target", "z", "safety_stock", "reorder_point", "on_hand_units",
    "order_up_to_level", "raw_order_qty", "recommended_order_qty", "unit_price", "unit_cost",
)


def order_up_to(mu: Column, on_hand: Column, days: int = ORDER_UP_TO_DAYS) -> tuple[Column, Column]:
    """(level, raw quantity): level = days * mu, quantity = max(level - on-hand, 0); NULL without stock."""
    level = F.lit(float(days)) * mu
    raw = F.when(on_hand.isNotNull(), F.greatest(level - on_hand, F.lit(0.0)))
    return level, raw


def reorder_policy(inputs: DataFrame, fact_inventory: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Per series: clamped z, safety stock, reorder point, stock, top-up order, price and cost.

    Uses the rounded demand statistics of `inputs`.  The reorder point does not
    gate the order and open orders are ignored.
    """
    lo, hi = SERVICE_LEVEL_CLAMP
    level = F.col("service_level_target")
    z = normal_quantile(F.least(F.greatest(level, F.lit(lo)), F.lit(hi)))
    stock = current_inventory(inputs, fact_inventory).drop("as_of_date")
    prices = sku_unit_price_cost(fact_sales)
    p = inputs.drop("reorder_point", "safety_stock", "recommended_order_qty").join(stock, K, "left")
    p = p.join(prices, "sku_id", "left").withColumn("z", z)
    mu, sigma, L = F.col("avg_daily_demand"), F.col("demand_std_dev"), F.col("lead_time_days")
    ss = safety_stock(F.col("z"), sigma, L)
    p = p.withColumn("safety_stock", ss).withColumn("reorder_point", reorder_point(mu, L, F.col("safety_stock")))
    level_col, raw = order_up_to(mu, F.col("on_hand_units"))
    p = p.withColumns({"order_up_to_level": level_col, "raw_order_qty": raw})
    p = p.withColumn("recommended_order_qty", F.rint(F.col("raw_order_qty")))
    return p.select(*POLICY_COLUMNS)


def constrain_order(policy: DataFrame, products: DataFrame) -> DataFrame:
    """Apply catalog order constraints to the raw order quantity, in order.

    A positive quantity is raised to the minimum order quantity (a floor, not a
    multiple), then capped at mu * shelf life, then rounded half to even.  The
    shelf-life cap may undercut the MOQ.  NULL stays NULL and 0 stays 0.
    """
    cat = first_product_per_sku(products).select("sku_id", "moq_units", "shelf_life_days")
    p = policy.join(cat, "sku_id", "left")
    q, moq, shelf = F.col("raw_order_qty"), F.col("moq_units"), F.col("shelf_life_days")
    q1 = F.when((q > 0) & moq.isNotNull(), F.greatest(q, moq)).otherwise(q)
    q2 = F.when(shelf.isNotNull(), F.least(q1, F.col("avg_daily_demand") * shelf)).otherwise(q1)
    rec = F.when(q.isNotNull(), F.rint(q2))
    return p.select(*K, "raw_order_qty", "moq_units", "shelf_life_days", rec.alias("recommended_order_qty"))


IMPACT_COLUMNS = (
    "store_id", "sku_id", "baseline_stockout_flag", "stockout_days_base", "stockout_days_avoided",
    "lost_units_avoided_base", "lost_units_avoided_best", "lost_units_avoided_worst",
    "lost_sales_value_base", "lost_sales_value_best", "lost_sales_value_worst",
    "inventory_value_before", "inventory_value_after", "inventory_value_change",
)


def policy_impact(policy: DataFrame, horizon_days: int = IMPACT_HORIZON_DAYS) -> DataFrame:
    """Projected impact per series, assuming the policy removes every stockout.

    A series below its reorder point is credited `horizon_days` stockout days
    avoided and mu * L lost units (x1.2 best, x0.8 worst), valued at its unit
    price.  Inventory value changes by the order quantity at unit cost.
    """
    oh, rop = F.col("on_hand_units"), F.col("reorder_point")
    flag = F.when(oh < rop, F.lit(1)).otherwise(F.lit(0))
    p = policy.withColumn("baseline_stockout_flag", flag)
    days = (F.col("baseline_stockout_flag") * F.lit(horizon_days)).cast("int")
    base = F.when(F.col("baseline_stockout_flag") == 1,
                  F.col("avg_daily_demand") * F.col("lead_time_days")).otherwise(F.lit(0.0))
    p = p.withColumns({"stockout_days_base": days, "stockout_days_avoided": days,
                       "lost_units_avoided_base": base})
    p = p.withColumns({
        "lost_units_avoided_best": F.col("lost_units_avoided_base") * F.lit(BEST_CASE),
        "lost_units_avoided_worst": F.col("lost_units_avoided_base") * F.lit(WORST_CASE),
    })
    price, cost = F.col("unit_price"), F.col("unit_cost")
    p = p.withColumns({
        "lost_sales_value_base": F.col("lost_units_avoided_base") * price,
        "lost_sales_value_best": F.col("lost_units_avoided_best") * price,
        "lost_sales_value_worst": F.col("lost_units_avoided_worst") * price,
        "inventory_value_before": oh * cost,
        "inventory_value_after": (oh + F.col("recommended_order_qty")) * cost,
    })
    p = p.withColumn("inventory_value_change", F.col("inventory_value_after") - F.col("inventory_value_before"))
    return p.select(*IMPACT_COLUMNS)


IMPACT_METRICS = (
    "stockout_days_avoided", "lost_units_avoided_base", "lost_units_avoided_best",
    "lost_units_avoided_worst", "lost_sales_value_base", "lost_sales_value_best",
    "lost_sales_value_worst", "inventory_value_change",
)


def impact_summary(impact: DataFrame) -> DataFrame:
    """Eight chain-wide totals as (metric, value) rows; missing values count 0, 3 decimals."""
    from shelfwise.functions.numeric import rnd

    totals = impact.agg(
        *[rnd(F.coalesce(F.sum(F.col(m).cast("double")), F.lit(0.0)), 3).alias(m) for m in IMPACT_METRICS]
    )
    return totals.unpivot([], list(IMPACT_METRICS), "metric", "value")
