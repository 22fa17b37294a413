"""Stock-risk segmentation of daily positions and the stockout investigation.

Every store x SKU x day stock position is compared with its series' demand
and lead time.  Later reports rank segments, positions, categories and stores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import rnd
from shelfwise.operators import SERIES
from shelfwise.operators.forecast import rank_rows

K = list(SERIES)
OVERSTOCK_DAYS = 45.0
STOCKOUT_RISK = "Stockout Risk"
OVERSTOCK_RISK = "Overstock Risk"
HEALTHY = "Healthy"
# Action per segment, in segment order.
ACTIONS = {
    STOCKOUT_RISK: "Replenish / Expedite",
    OVERSTOCK_RISK: "Transfer / Discount / Reduce Reorder",
    HEALTHY: "Maintain",
}

RISK_COLUMNS = (
    "date", "store_id", "sku_id", "category", "on_hand_units", "stockout_flag",
    "avg_daily_demand", "lead_time_days", "doh", "lt_demand", "risk_segment",
    "recommended_action", "lost_sales_units",
)


def sku_prefix_category(sku: Column | None = None) -> Column:
    """Category as the first three characters of the SKU ID."""
    return F.substring(F.col("sku_id") if sku is None else sku, 1, 3)


def risk_segment(
    fact_inventory: DataFrame,
    inputs: DataFrame,
    overstock_days: float = OVERSTOCK_DAYS,
    category: Column | None = None,
) -> DataFrame:
    """Classify every stock position; first match wins.

    on-hand < mu * L -> Stockout Risk; days on hand (3 decimals) > threshold ->
    Overstock Risk; else Healthy.  Comparisons with NULL are false, so zero or
    unknown demand reads as Healthy.  `lost_sales_units` is mu on stockout days.
    """
    pos = fact_inventory.join(
        inputs.select(*K, "avg_daily_demand", "lead_time_days"), K, "left"
    )
    oh, mu, L = F.col("on_hand_units"), F.col("avg_daily_demand"), F.col("lead_time_days")
    doh = F.when(mu != 0, rnd(oh / mu, 3))
    lt_demand = mu * L
    seg = (
        F.when(oh < lt_demand, F.lit(STOCKOUT_RISK))
        .when(doh > overstock_days, F.lit(OVERSTOCK_RISK))
        .otherwise(F.lit(HEALTHY))
    )
    pos = pos.withColumns({"doh": doh, "lt_demand": lt_demand}).withColumn("risk_segment", seg)
    action = (
        F.when(F.col("risk_segment") == STOCKOUT_RISK, F.lit(ACTIONS[STOCKOUT_RISK]))
        .when(F.col("risk_segment") == OVERSTOCK_RISK, F.lit(ACTIONS[OVERSTOCK_RISK]))
        .otherwise(F.lit(ACTIONS[HEALTHY]))
    )
    return pos.withColumns(
        {
            "category": sku_prefix_category() if category is None else category,
            "recommended_action": action,
            "lost_sales_units": F.when(F.col("stockout_flag") == 1, mu).otherwise(F.lit(0.0)),
        }
    ).select(*RISK_COLUMNS)


def latest_positions(segments: DataFrame, max_date: Column | None = None) -> DataFrame:
    """Only the positions on the latest inventory date: one current snapshot per series.

    Pass `max_date` when known (the stock feed's latest date) to avoid a
    subquery that recomputes the positions.
    """
    from shelfwise.operators.common import fetch_scalars

    m = max_date if max_date is not None else fetch_scalars(segments, m=F.max("date"))["m"]
    return segments.where(F.col("date") == m)


def risk_distribution(segments: DataFrame) -> DataFrame:
    """Positions per segment, largest first."""
    counts = segments.groupBy("risk_segment").agg(F.count(F.lit(1)).alias("rows"))
    ranked = rank_rows(counts, [F.col("rows").desc(), F.col("risk_segment").asc()])
    return ranked.select("rank", "risk_segment", "rows")


def top_positions(
    segments: DataFrame, segment: str, order: Sequence[Column], columns: Sequence[str], n: int = 10
) -> DataFrame:
    """The first `n` positions of one segment in `order`, numbered from 1."""
    top = segments.where(F.col("risk_segment") == segment).orderBy(*order).limit(n)
    return rank_rows(top, list(order)).select("rank", *columns)


def top_stockout_risk(segments: DataFrame, n: int = 10) -> DataFrame:
    """Stockout-risk positions with the least stock on hand."""
    order = [F.col("on_hand_units").asc(), *[F.col(c).asc() for c in (*K, "date")]]
    cols = ["date", *K, "on_hand_units", "avg_daily_demand", "lead_time_days", "lt_demand",
            "risk_segment", "recommended_action"]
    return top_positions(segments, STOCKOUT_RISK, order, cols, n)


def top_overstock_risk(segments: DataFrame, n: int = 10) -> DataFrame:
    """Overstock-risk positions with the most days on hand."""
    order = [F.col("doh").desc(), *[F.col(c).asc() for c in (*K, "date")]]
    cols = ["date", *K, "on_hand_units", "avg_daily_demand", "doh", "risk_segment", "recommended_action"]
    return top_positions(segments, OVERSTOCK_RISK, order, cols, n)


def top_stockout_categories(segments: DataFrame, n: int = 2) -> DataFrame:
    """Categories with the highest stockout rate (mean daily stockout flag)."""
    rates = segments.groupBy("category").agg(F.avg("stockout_flag").alias("stockout_rate"))
    top = rates.orderBy(F.col("stockout_rate").desc(), F.col("category").asc()).limit(n)
    return rank_rows(top, [F.col("stockout_rate").desc(), F.col("category").asc()]).select(
        "rank", "category", "stockout_rate"
    )


def category_stockout_metrics(segments: DataFrame, top: DataFrame) -> DataFrame:
    """Stockout rate, lost-sales proxy and spread of series demand for the given categories.

    The spread is the sample deviation of the per-series demand over daily
    rows, so it measures differences between series, weighted by their days.
    """
    rows = segments.join(top.select("category"), "category", "left_semi")
    return rows.groupBy("category").agg(
        rnd(F.avg("stockout_flag"), 3).alias("stockout_rate"),
        rnd(F.coalesce(F.sum("lost_sales_units"), F.lit(0.0)), 3).alias("lost_sales_proxy_units"),
        rnd(F.stddev_samp("avg_daily_demand"), 3).alias("demand_volatility"),
    )


def store_contribution(segments: DataFrame, top: DataFrame) -> DataFrame:
    """Stockout days per store within each given category."""
    rows = segments.join(top.select("category"), "category", "left_semi")
    per = rows.groupBy("category", "store_id").agg(
        F.sum("stockout_flag").cast("long").alias("stockout_days")
    )
    return per.orderBy(F.col("category").asc(), F.col("stockout_days").desc(), F.col("store_id").asc())


def top_stores_per_category(contribution: DataFrame, n: int = 3) -> DataFrame:
    """The `n` stores with the most stockout days in each category."""
    w = Window.partitionBy("category").orderBy(F.col("stockout_days").desc(), F.col("store_id").asc())
    ranked = contribution.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "store_id", "stockout_days")


def store_concentration(contribution: DataFrame, n: int = 10) -> DataFrame:
    """Stores with the most stockout days summed over the given categories."""
    per = contribution.groupBy("store_id").agg(F.sum("stockout_days").cast("long").alias("stockout_days"))
    order = [F.col("stockout_days").desc(), F.col("store_id").asc()]
    return rank_rows(per.orderBy(*order).limit(n), order).select("rank", "store_id", "stockout_days")


# Default texts of an investigation record; callers may supply their own.
INVESTIGATION_TEXTS = {
    "key_issue_observed": "Volatile demand with a high stockout rate",
    "hypothesis_1": "Safety stock is underestimated for variable demand",
    "validation_experiment_1": (
        "Recompute safety stock at a higher service level and backtest stockout days"
    ),
    "hypothesis_2": "Promotions are missing from the demand forecast",
    "validation_experiment_2": "Add the promotion flag to the forecast and compare WAPE and bias",
    "evidence_used": "Stockout rate, lost-sales proxy units and demand volatility per category",
}


def investigation_table(metrics: DataFrame, texts: dict[str, str] | None = None) -> DataFrame:
    """One investigation record per category: issue, two hypotheses, two experiments, evidence."""
    t = INVESTIGATION_TEXTS if texts is None else texts
    return metrics.select("category", *[F.lit(t[c]).alias(c) for c in INVESTIGATION_TEXTS])
