"""Named queries for the continuous and incremental jobs.

Each runs its job over the feeds in `data_dir` as the landing source, keeping
checkpoints and tables in the session's shared folder under a name derived
from `data_dir`; a rerun resumes from that state and ends in the same
tables.  Each returns the job's output table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.model import RetailData
from shelfwise.sources.feeds import feed_path, read_feed
from shelfwise.sources.sinks import input_tag, shared_dir
from shelfwise.streaming import incremental, inventory, orders, sales


def _state(spark: SparkSession, name: str, data_dir: str) -> str:
    return os.path.join(shared_dir(spark), "shelfwise", "streams", f"{name}-{input_tag(spark, data_dir)}")


def _fmt(path: str) -> str:
    return os.path.splitext(path)[1].lstrip(".") or "parquet"


def ingest_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily (date, store, SKU) units and line counts, ingested as a stream."""
    src = feed_path(spark, data_dir, "sales_daily")
    base = _state(spark, "ingest_sales", data_dir)
    table = os.path.join(base, "table")
    sales.ingest_sales_stream(spark, src, table, os.path.join(base, "checkpoint"), fmt=_fmt(src))
    return sales.read_daily_sales(spark, table)


def stream_store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current units and line counts per (store, sales day), maintained as a stream."""
    src = feed_path(spark, data_dir, "sales_daily")
    base = _state(spark, "store_day_totals", data_dir)
    table = os.path.join(base, "table")
    sales.stream_store_daily_totals(spark, src, table, os.path.join(base, "checkpoint"), fmt=_fmt(src))
    return sales.read_store_day_totals(spark, table)


def ingest_inventory_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily stock snapshot (latest reading per key by _seq), merged as a stream."""
    src = feed_path(spark, data_dir, "inventory_daily")
    base = _state(spark, "ingest_inventory", data_dir)
    table = os.path.join(base, "snapshot")
    inventory.ingest_inventory_stream(spark, src, table, os.path.join(base, "checkpoint"), fmt=_fmt(src))
    return inventory.read_snapshot(spark, table)


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stockout alerts (keys whose latest reading is 0), maintained as a stream."""
    src = feed_path(spark, data_dir, "inventory_daily")
    base = _state(spark, "stockout_alerts", data_dir)
    alerts = os.path.join(base, "alerts")
    inventory.stream_stockout_alerts(
        spark, src, os.path.join(base, "snapshot"), alerts, os.path.join(base, "events"),
        os.path.join(base, "checkpoint"), fmt=_fmt(src),
    )
    return inventory.read_alerts(spark, alerts)


def merge_purchase_orders(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """The order master after merging the order feed in `_seq` order, in `batches` slices."""
    raw = read_feed(spark, feed_path(spark, data_dir, "purchase_orders"), "purchase_orders")
    base = _state(spark, "order_master", data_dir)
    cuts = _cuts(raw, "_seq", batches)
    master = None
    for lo, hi in zip([None, *cuts], [*cuts, None]):
        part = raw
        if lo is not None:
            part = part.where(F.col("_seq") > lo)
        if hi is not None:
            part = part.where(F.col("_seq") <= hi)
        master = orders.merge_purchase_orders(spark, os.path.join(base, "master"), part)
    return master


def refresh_fact_sales_incremental(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """The sales fact refreshed batch by batch as lines land in `loaded_at` order.

    A later run merges the lines that landed since, also those with the very
    time at which the last run ended.
    """
    r = RetailData(spark, data_dir)
    base = _state(spark, "fact_refresh", data_dir)
    raw = r.feeds.sales_daily
    incremental.finish_batch(spark, base, raw, r.calendar, r.products)
    first = incremental.next_batch(spark, base)
    raw = incremental.lines_to_merge(spark, base, raw)
    if first and raw.isEmpty():
        return incremental.read_refreshed_fact(spark, base)
    cuts = _cuts(raw, "loaded_at", batches)
    for i, (lo, hi) in enumerate(zip([None, *cuts], [*cuts, None])):
        part = raw
        if lo is not None:
            part = part.where(F.col("loaded_at") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("loaded_at") <= F.lit(hi))
        incremental.refresh_fact_sales(spark, base, part, first + i, r.calendar, r.products)
    return incremental.read_refreshed_fact(spark, base)


def _cuts(df: DataFrame, column: str, batches: int) -> list:
    """Batch boundaries: `batches - 1` approximate quantiles of `column` (a few values)."""
    if batches <= 1:
        return []
    probs = [i / batches for i in range(1, batches)]
    col = F.col(column).cast("long") if column == "loaded_at" else F.col(column)
    qs = df.agg(F.percentile_approx(col, probs, 1000).alias("q")).first()["q"] or []
    if column == "loaded_at":
        import datetime as _dt

        return sorted({_dt.datetime.fromtimestamp(q, tz=_dt.timezone.utc) for q in qs})
    return sorted(set(qs))
