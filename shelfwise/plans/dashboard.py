"""Data behind the four dashboard views, and their headline tiles.

The dashboard relates sales and stock on (store, SKU, date) and sales to the
replenishment inputs on (store, SKU), never joining grains that would double
count.  Views:

* executive summary - chain KPIs (units, revenue, fill rate, stockout rate,
  series at risk);
* forecast explorer - daily actual vs forecast totals and model scores;
* inventory risk monitor - current risk snapshot and segment counts;
* replenishment planner - per series stock, reorder point, order and the
  next 28 days of forecast demand.

`dashboard_views` writes each view's table to the shared folder and returns
the headline tiles as (view, metric, value).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import forecast, reports, risk
from shelfwise.plans import queries
from shelfwise.plans.model import CuratedData
from shelfwise.sources.sinks import read_table, tables_folder, write_table


def _tiles(view: str, df: DataFrame, metric: str, value: str) -> DataFrame:
    return df.select(F.lit(view).alias("view"), F.col(metric).cast("string").alias("metric"),
                     F.col(value).cast("double").alias("value"))


def dashboard_views(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four views' tables and return their headline tiles."""
    r = CuratedData(spark, data_dir)
    base = out_dir if out_dir is not None else tables_folder(spark, data_dir)
    kpis = reports.executive_kpis(r.fact_sales, r.fact_inventory, r.sales_lines, r.latest_segments)
    explorer = forecast.actual_vs_forecast(r.backtest)
    scores = forecast.forecast_scorecard(r.backtest)
    snapshot = r.latest_segments
    planner = queries.replenishment_planner_view(spark, data_dir)
    views = {
        "executive_summary": kpis,
        "forecast_explorer": explorer,
        "risk_monitor": snapshot,
        "replenishment_planner": planner,
    }
    for name, df in views.items():
        path = os.path.join(base, "dashboard", name)
        write_table(df, path)
        views[name] = read_table(spark, path)
    kpis, snapshot, planner = (views[v] for v in ("executive_summary", "risk_monitor", "replenishment_planner"))
    scores_long = scores.select(
        F.explode(F.array(
            F.struct(F.concat(F.col("model"), F.lit("_wape")).alias("metric"), F.col("wape").alias("value")),
            F.struct(F.concat(F.col("model"), F.lit("_bias")).alias("metric"), F.col("bias").alias("value")),
        )).alias("t")
    ).select("t.*")
    segments_now = risk.risk_distribution(snapshot)
    planner_tiles = planner.agg(
        F.count(F.when(F.col("below_reorder_point"), 1)).alias("series_below_reorder_point"),
        F.coalesce(F.sum("recommended_order_qty"), F.lit(0.0)).alias("total_recommended_order_qty"),
        F.coalesce(F.sum("forecast_28d"), F.lit(0.0)).alias("forecast_28d_units"),
    ).unpivot([], ["series_below_reorder_point", "total_recommended_order_qty", "forecast_28d_units"],
              "metric", "value")
    parts = [
        _tiles("executive_summary", kpis, "metric", "value"),
        _tiles("forecast_explorer", scores_long, "metric", "value"),
        _tiles("risk_monitor", segments_now, "risk_segment", "rows"),
        _tiles("replenishment_planner", planner_tiles, "metric", "value"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
