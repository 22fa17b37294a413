"""Streaming merge of landing stock readings, and stockout alerts.

The snapshot keeps, per (date, store, SKU), the reading with the highest
`_seq`.  Each micro-batch reduces its own readings to one winner per key and
merges it with the stored row, keeping the higher `_seq`; a late re-send of
an older reading therefore never overwrites a recount.  The merge is a pure
function of stored and incoming rows, so no streaming state is needed and a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import clean_inventory_readings
from shelfwise.sources.files import path_exists
from shelfwise.streaming.sales import _run, landing_stream
from shelfwise.streaming.tables import read_keyed_table, table_exists, upsert_by_partition

SNAPSHOT_COLUMNS = ("date", "store_id", "sku_id", "on_hand_close", "_seq")
ALERT_COLUMNS = ("date", "store_id", "sku_id", "_seq")
ALERT_TABLE_COLUMNS = ("date", "store_id", "sku_id", "_seq", "active")
KEY = ["date", "store_id", "sku_id"]


def batch_winners(readings: DataFrame) -> DataFrame:
    """One reading per key within a batch: the highest `_seq`, its value kept even when NULL."""
    clean = clean_inventory_readings(readings)
    return clean.groupBy(*KEY).agg(
        F.max_by(F.col("on_hand_close"), F.col("_seq")).alias("on_hand_close"),
        F.max("_seq").alias("_seq"),
    ).select(*SNAPSHOT_COLUMNS)


def merge_snapshot(spark: SparkSession, winners: DataFrame, snapshot_path: str) -> None:
    """Merge per-key winners into the snapshot, keeping whichever reading has the higher `_seq`."""
    upsert_by_partition(
        winners, snapshot_path, KEY, "date",
        keep_existing=F.col("_old__seq") >= F.col("_new__seq"),
    )


def ingest_inventory_stream(
    spark: SparkSession,
    source: str,
    snapshot_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    timeout: float | None = None,
):
    """Keep the daily stock snapshot current as readings land; returns the query."""
    readings = landing_stream(spark, source, "inventory_daily", fmt, max_files_per_trigger)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_snapshot(spark, batch_winners(batch), snapshot_path)

    return _run(readings.writeStream.foreachBatch(merge), checkpoint, available_now, timeout)


def _new_events(spark: SparkSession, state: DataFrame, alerts_path: str) -> DataFrame:
    """Alerts raised and withdrawn by the current `state` of some keys, against the alert table."""
    before = state.limit(0)
    if table_exists(spark, alerts_path):
        before = read_keyed_table(spark, alerts_path, ALERT_TABLE_COLUMNS).where(F.col("active"))
    joined = state.join(before.select(*KEY, F.col("_seq").alias("_was_seq")), KEY, "left")
    raised = joined.where(F.col("active") & (F.col("_was_seq").isNull() | (F.col("_was_seq") != F.col("_seq"))))
    withdrawn = joined.where(~F.col("active") & F.col("_was_seq").isNotNull())
    return raised.select(*ALERT_COLUMNS, F.lit("raised").alias("status")).unionByName(
        withdrawn.select(*KEY, F.col("_was_seq").alias("_seq"), F.lit("withdrawn").alias("status"))
    )


def stream_stockout_alerts(
    spark: SparkSession,
    source: str,
    snapshot_path: str,
    alerts_path: str,
    events_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    timeout: float | None = None,
):
    """Maintain current stockout alerts and publish raised/withdrawn events; returns the query.

    A key is alerted when its winning reading is exactly 0.  A later recount
    that is not 0 withdraws it.  The alert table keeps every touched key with
    an `active` flag, so a withdrawal is an update, never a delete.  Events are
    written once per batch id, so a replayed batch neither adds nor loses any.
    """
    readings = landing_stream(spark, source, "inventory_daily", fmt, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        winners = batch_winners(batch)
        merge_snapshot(spark, winners, snapshot_path)
        # Current winners of the keys this batch touched, after the merge.
        current = read_keyed_table(spark, snapshot_path, SNAPSHOT_COLUMNS).join(
            winners.select(*KEY), KEY, "left_semi"
        )
        state = current.select(
            *KEY, "_seq", F.coalesce(F.col("on_hand_close") == 0, F.lit(False)).alias("active")
        ).checkpoint(eager=True)
        # Events compare with the alerts before this batch, so they are complete before those change.
        events_folder = f"{events_path}/batch_id={batch_id}"
        if not path_exists(spark, f"{events_folder}/_SUCCESS"):
            _new_events(spark, state, alerts_path).write.mode("overwrite").parquet(events_folder)
        upsert_by_partition(state.select(*ALERT_TABLE_COLUMNS), alerts_path, KEY, "date")

    return _run(readings.writeStream.foreachBatch(merge), checkpoint, available_now, timeout)


def read_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The current daily stock snapshot."""
    if not table_exists(spark, snapshot_path):
        return spark.createDataFrame([], "date date, store_id string, sku_id string, "
                                         "on_hand_close double, _seq bigint")
    return read_keyed_table(spark, snapshot_path, SNAPSHOT_COLUMNS)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The current stockout alerts (keys whose winning reading is exactly 0)."""
    if not table_exists(spark, alerts_path):
        return spark.createDataFrame([], "date date, store_id string, sku_id string, _seq bigint")
    table = read_keyed_table(spark, alerts_path, ALERT_TABLE_COLUMNS)
    return table.where(F.col("active")).select(*ALERT_COLUMNS)
