"""Incremental refresh of the daily sales fact from newly landed sales lines.

State kept under one folder:

* `daily/v=<batch>` - snapshots of daily units per (series, date) after each
  batch, with the latest `loaded_at` merged so far.  A batch whose snapshot
  exists is already merged, which is how reruns and restarts stay idempotent:
  batch id and position in the feed are recorded by the very write that
  applies the batch.
* `applied/v=<batch>` - written once the fact holds the batch too.  Where it
  is missing for the newest snapshot, the run stopped in between, and the fact
  is built again from that snapshot.
* `edge/v=<batch>` - the merged lines with the latest `loaded_at`.  Lines may
  still land with that very time, so the next run reads it again without these.
* `fact/bucket=<b>` - the sales fact, partitioned by a hash bucket of the
  series.  A batch rewrites only the buckets of series it touched (their
  gap rows, revenue and outlier flags are recomputed from the full daily
  history of the series).  Days after the fact's last one are appended to the
  other buckets as gap rows, which change no outlier flag; only a day before
  its first one has every bucket rewritten.

After any sequence of batches covering the feed, the fact equals the full
build over the whole feed.
"""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import SERIES
from shelfwise.operators.cleaning import clean_sales_lines
from shelfwise.operators.facts import (
    FACT_SALES_COLUMNS, by_series, daily_sales, enrich_calendar, fact_sales_from_daily, grid_extent,
)
from shelfwise.streaming.tables import latest_snapshot, snapshot_versions, table_exists, write_snapshot

K = list(SERIES)
N_BUCKETS = 64


def _bucket(n_buckets: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in K]), F.lit(n_buckets)).cast("int")


def refresh_fact_sales(
    spark: SparkSession,
    state_path: str,
    lines_raw: DataFrame,
    batch_id: int,
    calendar: DataFrame,
    products: DataFrame,
    n_buckets: int = N_BUCKETS,
) -> None:
    """Apply one batch of raw sales lines (ids must increase from batch to batch).

    A batch older than the newest one applied is ignored: its lines are in the
    fact already.
    """
    daily_path = os.path.join(state_path, "daily")
    fact_path = os.path.join(state_path, "fact")
    versions = snapshot_versions(spark, daily_path)
    if versions and batch_id < versions[-1]:
        return
    whole = versions[-1:] == snapshot_versions(spark, os.path.join(state_path, "applied"))[-1:]
    earlier = [v for v in versions if v < batch_id]
    prev = spark.read.parquet(f"{daily_path}/v={earlier[-1]}").drop("loaded_to") if earlier else None
    lines = clean_sales_lines(lines_raw)
    if batch_id not in versions:
        new = lines.select(*K, "date", "units_sold")
        every = new if prev is None else prev.unionByName(new)
        merged = daily_sales(by_series(every, grid_extent(every).partitions))
        seen = lines_raw.agg(F.max("loaded_at")).first()[0]
        before = loaded_to(spark, state_path)
        latest = max((t for t in (seen, before) if t is not None), default=None)
        edge = lines_raw.where(F.col("loaded_at") == F.lit(latest))
        if before is not None and before == latest:
            edge = edge.unionByName(spark.read.parquet(f"{state_path}/edge/v={earlier[-1]}"))
        edge.write.mode("overwrite").parquet(f"{state_path}/edge/v={batch_id}")
        merged = merged.withColumn("loaded_to", F.lit(latest).cast("timestamp"))
        merged.write.mode("overwrite").parquet(f"{daily_path}/v={batch_id}")
    daily = spark.read.parquet(f"{daily_path}/v={batch_id}").drop("loaded_to")

    bounds_now = daily.agg(F.min("date"), F.max("date")).first()
    bounds_before = prev.agg(F.min("date"), F.max("date")).first() if prev is not None else None
    rebuild_all = (not whole) or (not table_exists(spark, fact_path)) or bounds_before is None or bounds_before[0] != bounds_now[0]
    lo, hi = F.lit(bounds_now[0]).cast("date"), F.lit(bounds_now[1]).cast("date")
    if rebuild_all:
        scope = daily
    else:
        buckets = lines.select(_bucket(n_buckets).alias("bucket")).distinct()  # n_buckets rows at most
        scope = daily.withColumn("bucket", _bucket(n_buckets)).join(
            F.broadcast(buckets), "bucket", "left_semi"
        ).drop("bucket")
        if bounds_before[1] < bounds_now[1]:
            untouched = spark.read.parquet(fact_path).join(F.broadcast(buckets), "bucket", "left_anti")
            gaps = _gap_rows(untouched, bounds_before[1], bounds_now[1], calendar)
            gaps.write.mode("append").partitionBy("bucket").parquet(fact_path)
    fact = fact_sales_from_daily(scope, calendar, products, min_date=lo, max_date=hi)
    # One bucket to a task, or a share of it if it is large: scattered buckets would get a small file from every task.
    slots = n_buckets * -(-grid_extent(scope).partitions // n_buckets)
    (
        fact.repartitionById(slots, _bucket(slots))
        .withColumn("bucket", _bucket(n_buckets))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if rebuild_all else "dynamic")
        .partitionBy("bucket")
        .parquet(fact_path)
    )
    write_snapshot(spark.range(1), os.path.join(state_path, "applied"), batch_id)


def _gap_rows(fact: DataFrame, last: date, new_last: date, calendar: DataFrame) -> DataFrame:
    """Rows without sales for every series of `fact` on the days after `last`, up to `new_last`."""
    days = F.sequence(F.date_add(F.lit(last), 1), F.lit(new_last))
    series = fact.where(F.col("date") == F.lit(last)).select("bucket", *K, F.explode(days).alias("date"))
    none = F.lit(None).cast("double")
    rows = enrich_calendar(series, calendar).withColumns({"units_sold": none, "revenue": none, "margin_proxy": none, "outlier_flag": F.lit(False)})
    return rows.select(*FACT_SALES_COLUMNS, "bucket")


def lines_to_merge(spark: SparkSession, state_path: str, lines_raw: DataFrame) -> DataFrame:
    """Lines that no batch has merged yet, among all that landed in `loaded_at` order."""
    done = loaded_to(spark, state_path)
    if done is None:
        return lines_raw
    edge = latest_snapshot(spark, os.path.join(state_path, "edge"))
    return lines_raw.where(F.col("loaded_at") >= F.lit(done)).exceptAll(edge.select(*lines_raw.columns))


def loaded_to(spark: SparkSession, state_path: str) -> datetime | None:
    """The latest `loaded_at` merged so far; None before the first batch."""
    newest = latest_snapshot(spark, os.path.join(state_path, "daily"))
    return None if newest is None else newest.agg(F.max("loaded_to")).first()[0]


def next_batch(spark: SparkSession, state_path: str) -> int:
    """The id that the next batch of new lines gets."""
    return max(snapshot_versions(spark, os.path.join(state_path, "daily")), default=-1) + 1


def finish_batch(spark: SparkSession, state_path: str, lines_raw: DataFrame, calendar: DataFrame, products: DataFrame) -> None:
    """Complete the fact if a run stopped after merging a batch; lines_raw gives the schema only."""
    newest = snapshot_versions(spark, os.path.join(state_path, "daily"))[-1:]
    if newest and newest != snapshot_versions(spark, os.path.join(state_path, "applied"))[-1:]:
        refresh_fact_sales(spark, state_path, lines_raw.limit(0), newest[0], calendar, products)


def read_refreshed_fact(spark: SparkSession, state_path: str) -> DataFrame:
    """The incrementally maintained sales fact."""
    return spark.read.parquet(os.path.join(state_path, "fact")).select(*FACT_SALES_COLUMNS)
