"""Streaming ingest of landing sales lines.

Lines land as files (Parquet, CSV or JSON) in a folder.  A file-stream query
cleans them, aggregates per key with Structured Streaming state, and upserts
the changed keys' current totals into a date-partitioned table.  No watermark
is set on purpose: a line loaded weeks after its sales day must still update
that day, so the state keeps one entry per key (use the RocksDB state store
provider for large key counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import clean_sales_lines
from shelfwise.sources.feeds import FEED_SCHEMAS
from shelfwise.sources.files import is_file
from shelfwise.streaming.tables import read_keyed_table, table_exists, upsert_by_partition

DAILY_SALES_COLUMNS = ("date", "store_id", "sku_id", "units_sold", "lines_received")
STORE_DAY_COLUMNS = ("store_id", "date", "units_sold", "lines")


def landing_stream(spark: SparkSession, source: str, feed: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of `source` (a folder, a glob or one file) with the feed's declared schema.

    A single file is streamed through a glob that matches only it, because the
    file source discovers files under a folder.
    """
    if is_file(spark, source):
        head, _, tail = source.rpartition("/")
        source = f"{head}/[{tail[0]}]{tail[1:]}"
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(source)


def _run(query_builder, checkpoint: str, available_now: bool, timeout: float | None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout)
    return q


def _daily_totals(lines: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    clean = clean_sales_lines(lines)
    return clean.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col("units_sold"), F.lit(0.0))).alias("units_sold"),
        F.count(F.lit(1)).alias(count_name),
    )


def ingest_sales_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    timeout: float | None = None,
):
    """Keep (date, store, SKU) units and line counts current as lines land; returns the query.

    With `available_now` the query processes what has landed and stops; rerun
    it later (same checkpoint) to resume exactly where it stopped.
    """
    lines = landing_stream(spark, source, "sales_daily", fmt, max_files_per_trigger)
    totals = _daily_totals(lines, ["date", "store_id", "sku_id"], "lines_received")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_by_partition(batch.select(*DAILY_SALES_COLUMNS), table_path,
                            ["date", "store_id", "sku_id"], "date")

    return _run(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint,
                available_now, timeout)


def stream_store_daily_totals(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    timeout: float | None = None,
):
    """Keep units and line counts per (store, sales day) current as lines land; returns the query."""
    lines = landing_stream(spark, source, "sales_daily", fmt, max_files_per_trigger)
    totals = _daily_totals(lines, ["store_id", "date"], "lines")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_by_partition(batch.select(*STORE_DAY_COLUMNS), table_path, ["store_id", "date"], "date")

    return _run(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint,
                available_now, timeout)


def read_daily_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The current daily sales table (empty if nothing has landed)."""
    if not table_exists(spark, table_path):
        return spark.createDataFrame([], "date date, store_id string, sku_id string, "
                                         "units_sold double, lines_received bigint")
    return read_keyed_table(spark, table_path, DAILY_SALES_COLUMNS)


def read_store_day_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The current (store, day) totals table."""
    if not table_exists(spark, table_path):
        return spark.createDataFrame([], "store_id string, date date, units_sold double, lines bigint")
    return read_keyed_table(spark, table_path, STORE_DAY_COLUMNS)
