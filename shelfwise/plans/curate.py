"""The daily curation job: raw feeds -> three curated tables, validated, then written.

Steps: check the six feeds and fail naming every one that is missing or not
valid; read them with their declared schemas; clean; build the sales fact, the stock fact
and the replenishment inputs; validate all three; only then overwrite the
three tables; log the ten series with the most stockout days; return run counts.

The three outputs are persisted while they are validated and written, so each
is computed once.  A rerun overwrites all three completely.
"""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.facts import FACT_INVENTORY_COLUMNS, FACT_SALES_COLUMNS
from shelfwise.operators.replenishment import REPLENISHMENT_COLUMNS
from shelfwise.operators.reports import top_stockout_series
from shelfwise.plans.model import CURATED_SCHEMAS, RetailData
from shelfwise.sources.checks import FeedValidationError, require_valid, validate_raw_inputs
from shelfwise.sources.feeds import FEEDS, RawFeeds, feed_path, read_feed
from shelfwise.sources.sinks import read_table, tables_folder, write_table

log = logging.getLogger(__name__)

OUTPUT_TABLES = {
    "fact_sales_store_sku_daily": FACT_SALES_COLUMNS,
    "fact_inventory_store_sku_daily": FACT_INVENTORY_COLUMNS,
    "replenishment_inputs_store_sku": REPLENISHMENT_COLUMNS,
}


def read_raw_feeds(spark: SparkSession, data_dir: str):
    """Read the six feeds; fail naming every missing feed, else every one that is not valid."""
    missing_feeds = []
    raw = {}
    for f in FEEDS:
        try:
            path = feed_path(spark, data_dir, f)
        except FileNotFoundError:
            missing_feeds.append(f)
            continue
        raw[f] = read_feed(spark, path, f, declared=False)
    if missing_feeds:
        raise FeedValidationError("missing input feeds: " + ", ".join(missing_feeds))
    require_valid(validate_raw_inputs(RawFeeds(**raw)))
    return RawFeeds(**{f: read_feed(spark, feed_path(spark, data_dir, f), f) for f in FEEDS})


def validate_output(name: str, df: DataFrame, columns) -> int:
    """Fail unless the table has its columns and at least one row; return the row count."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise FeedValidationError(f"{name} lacks columns: {', '.join(missing)}")
    n = df.count()
    if n == 0:
        raise FeedValidationError(f"{name} is empty")
    return n


def curate_retail_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Run the whole ETL and return (metric, value) run counts.

    Tables go to `out_dir` (default: these feeds' folder in the shared one).
    """
    feeds = read_raw_feeds(spark, data_dir)
    r = RetailData(spark, feeds=feeds)
    log.info("stores in the master: %d", r.stores.count())
    outputs = {
        "fact_sales_store_sku_daily": r.fact_sales,
        "fact_inventory_store_sku_daily": r.fact_inventory,
        "replenishment_inputs_store_sku": r.replenishment_inputs,
    }
    persisted = {n: df.persist(StorageLevel.MEMORY_AND_DISK) for n, df in outputs.items()}
    try:
        counts = {n: validate_output(n, df, OUTPUT_TABLES[n]) for n, df in persisted.items()}
        outliers = persisted["fact_sales_store_sku_daily"].where(F.col("outlier_flag")).count()
        base = out_dir if out_dir is not None else tables_folder(spark, data_dir)
        for n, df in persisted.items():
            write_table(df.select(*OUTPUT_TABLES[n]), os.path.join(base, n), fmt=fmt)
        top = top_stockout_series(persisted["fact_inventory_store_sku_daily"]).collect()
        for row in top:
            log.info("stockout days %s %s %s", row["store_id"], row["sku_id"], row["stockout_days"])
    finally:
        for df in persisted.values():
            df.unpersist()
    metrics = [
        ("fact_sales_rows", counts["fact_sales_store_sku_daily"]),
        ("fact_inventory_rows", counts["fact_inventory_store_sku_daily"]),
        ("replenishment_rows", counts["replenishment_inputs_store_sku"]),
        ("outliers", outliers),
    ]
    return spark.createDataFrame(metrics, "metric string, value bigint")


def load_curated(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The three curated tables that `curate_retail_tables` wrote to `folder`, with their declared types."""
    return {name: read_table(spark, os.path.join(folder, name), fmt, schema) for name, schema in CURATED_SCHEMAS.items()}


def series_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per series of any curated table: units, revenue, stockout days, reorder point and order quantity.

    Each table is first reduced to its series.  Missing values are skipped; a
    column is NULL where a series has none.
    """
    key = ["store_id", "sku_id"]
    sales, stock, inputs = (tables[name].groupBy(*key) for name in CURATED_SCHEMAS)
    parts = [
        sales.agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue")),
        stock.agg(F.sum("stockout_flag").alias("stockout_days")),
        inputs.agg(F.max("reorder_point").alias("reorder_point"), F.max("recommended_order_qty").alias("recommended_order_qty")),
    ]
    together = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return together.groupBy(*key).agg(*[F.max(c).alias(c) for c in together.columns if c not in key])


def curate_files(spark: SparkSession, feeds_dir: str, out_dir: str) -> DataFrame:
    """Run the ETL on feed files, write the curated tables as CSV files, reload them and return their series overview.

    Feeds are headered CSV files or JSON arrays, or folders of such files, and
    need no `_seq`.  Nothing is written unless every feed is valid.
    """
    curate_retail_tables(spark, feeds_dir, out_dir, fmt="csv")
    return series_overview(load_curated(spark, out_dir, fmt="csv"))
