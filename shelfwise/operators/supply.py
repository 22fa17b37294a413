"""Open orders, supplier deliveries, purchase proposals and transfers between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import rnd
from shelfwise.functions.parse import nan_to_null, parse_date, parse_number
from shelfwise.functions.text import standardize_id
from shelfwise.operators import SERIES
from shelfwise.operators.cleaning import first_by_seq, first_product_per_sku, stripped
from shelfwise.operators.risk import OVERSTOCK_DAYS, OVERSTOCK_RISK, STOCKOUT_RISK

K = list(SERIES)


def clean_goods_receipts(raw: DataFrame) -> DataFrame:
    """One typed row per receipt (lowest `_seq`); a quantity that is no number counts 0."""
    first = stripped(first_by_seq(raw, ["receipt_id"]), ["received_date", "received_qty", "final_delivery"])
    return first.select(
        "receipt_id",
        standardize_id(F.col("po_id")).alias("po_id"),
        parse_date(F.col("received_date"), is_stripped=True).alias("received_date"),
        F.coalesce(parse_number(F.col("received_qty"), is_stripped=True), F.lit(0.0)).alias("received_qty"),
        F.coalesce(parse_number(F.col("final_delivery"), is_stripped=True) == 1, F.lit(False)).alias("is_final"),
    )


def received_orders(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Orders that have an ID, with the units received, whether a receipt was final, and the last delivery's date.

    `received_units` is NULL for orders without any receipt.
    """
    delivered = F.when(F.col("received_qty") > 0, F.col("received_date"))
    per_order = receipts.groupBy("po_id").agg(
        F.sum("received_qty").alias("received_units"),
        F.bool_or("is_final").alias("is_final"),
        F.max(delivered).alias("completed_on"),
    )
    return orders.where(F.col("po_id").isNotNull()).join(per_order, "po_id", "left")


def open_order_position(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per series: number of orders not yet fully received, their missing units and next expected date."""
    missing = F.col("order_qty") - F.coalesce(F.col("received_units"), F.lit(0.0))
    waiting = received_orders(orders, receipts).withColumn("missing", missing).where(
        (F.col("missing") > 0) & ~F.coalesce(F.col("is_final"), F.lit(False))
    )
    return waiting.groupBy(*K).agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.sum("missing").alias("open_units"),
        F.min("expected_receipt_date").alias("next_receipt_date"),
    )


def delivery_performance(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per series, over complete orders: planned and realized lead time (medians), on-time and in-full rates.

    An order is complete once a receipt is final or all its units arrived.  One
    that lacks a value which a figure needs is left out of that figure only.
    """
    in_full = F.col("received_units") >= F.col("order_qty")
    complete = received_orders(orders, receipts).where(F.col("is_final") | in_full)
    return complete.groupBy(*K).agg(
        F.count(F.lit(1)).alias("orders"),
        F.median("lead_time_days").alias("planned_lead_days"),
        F.median(F.datediff("completed_on", "order_date").cast("double")).alias("realized_lead_days"),
        F.avg((F.col("completed_on") <= F.col("expected_receipt_date")).cast("double")).alias("on_time_rate"),
        F.avg(in_full.cast("double")).alias("in_full_rate"),
    )


def purchase_proposals(
    policy: DataFrame, open_orders: DataFrame, products: DataFrame, case_packs: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Per series of the reorder policy: the order in whole cases, net of units on order.

    A positive need is raised to the minimum order, then filled up to whole
    cases.  Where that exceeds the shelf life's demand or the store's capacity,
    the order is as many whole cases as fit.  NULL without a stock position.
    """
    catalog = first_product_per_sku(products).select("sku_id", "moq_units", "shelf_life_days")
    packs = first_by_seq(case_packs.withColumn("sku_id", standardize_id(F.col("sku_id"))), ["sku_id"]).select(
        "sku_id", nan_to_null(F.col("units_per_case")).alias("units_per_case"))
    ids = {c: standardize_id(F.col(c)) for c in K}
    room = first_by_seq(capacity.withColumns(ids), K).select(
        *K, parse_number(F.col("max_store_capacity")).alias("max_store_capacity"))
    p = (policy.join(open_orders.select(*K, "open_units"), K, "left").join(room, K, "left")
         .join(catalog, "sku_id", "left").join(packs, "sku_id", "left")
         .withColumn("open_units", F.coalesce("open_units", F.lit(0.0))))
    need = F.greatest(F.col("order_up_to_level") - F.col("on_hand_units") - F.col("open_units"), F.lit(0.0))
    pack = F.col("units_per_case")
    p = p.withColumns({
        "need": F.rint(F.when(need > 0, F.greatest(need, F.col("moq_units"))).otherwise(F.lit(0.0))),
        "cap": F.rint(F.least(F.col("avg_daily_demand") * F.col("shelf_life_days"), F.col("max_store_capacity"))),
        "case_units": F.when((pack >= 1) & (pack == F.rint(pack)), pack).otherwise(F.lit(1.0)),
    })
    case, cap = F.col("case_units"), F.col("cap")
    filled = F.ceil(F.col("need") / case) * case
    fitting = F.greatest(F.floor(cap / case) * case, F.lit(0.0))
    order = F.when(F.col("on_hand_units").isNotNull(), F.when(filled > cap, fitting).otherwise(filled))
    return p.select(*K, "on_hand_units", "open_units", "case_units", order.alias("order_qty"))


def store_transfers(positions: DataFrame) -> DataFrame:
    """Units to move per SKU from overstocked stores to stores at stockout risk.

    `positions` are current risk positions.  Per SKU, surplus and needed units
    are laid out side by side, the largest store first; units at the same place
    belong together.  Where one store's share ends, a new transfer starts, so
    the work grows with the number of stores and not with the pairs of them.
    """
    spare = F.floor(F.col("on_hand_units") - rnd(F.lit(OVERSTOCK_DAYS) * F.col("avg_daily_demand"), 4))
    short = F.ceil(rnd(F.col("lt_demand"), 4) - F.col("on_hand_units"))
    gives = F.col("risk_segment") == OVERSTOCK_RISK
    units = F.when(gives, spare).when(F.col("risk_segment") == STOCKOUT_RISK, short)
    sides = positions.select("sku_id", "store_id", gives.alias("gives"), units.alias("units")).where("units >= 1")
    line = Window.partitionBy("sku_id", "gives").orderBy(F.desc("units"), "store_id").rowsBetween(
        Window.unboundedPreceding, 0)
    ends = sides.withColumn("end", F.sum("units").over(line)).groupBy("sku_id", "end").agg(
        F.max(F.when(F.col("gives"), F.col("store_id"))).alias("giver"),
        F.max(F.when(~F.col("gives"), F.col("store_id"))).alias("taker"),
    )
    by_place = Window.partitionBy("sku_id").orderBy("end")
    ahead = by_place.rowsBetween(0, Window.unboundedFollowing)
    return ends.select(
        "sku_id",
        F.first("giver", ignorenulls=True).over(ahead).alias("from_store_id"),
        F.first("taker", ignorenulls=True).over(ahead).alias("to_store_id"),
        (F.col("end") - F.coalesce(F.lag("end").over(by_place), F.lit(0))).alias("units"),
    ).where(F.col("from_store_id").isNotNull() & F.col("to_store_id").isNotNull())
