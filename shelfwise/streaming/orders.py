"""Upsert of purchase-order lines into a deduplicated order master.

The master keeps, per order, the line with the lowest `_seq` (per `po_id`, or
per fallback key for lines without one) and infers missing lead times.  A
merge is `union + first-by-seq`, which is idempotent: merging a batch twice,
or lines already present, changes nothing, and a later line for a known order
never replaces the first.  Each merge writes a new snapshot version, so a
failed merge leaves the previous master readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.cleaning import (
    PO_COLUMNS,
    clean_purchase_order_lines,
    dedup_purchase_orders,
    infer_lead_time,
)
from shelfwise.streaming.tables import latest_snapshot, snapshot_versions, write_snapshot


def merge_purchase_orders(spark: SparkSession, master_path: str, raw_lines: DataFrame) -> DataFrame:
    """Merge raw order lines into the master at `master_path`; returns the new master."""
    incoming = clean_purchase_order_lines(raw_lines)
    current = latest_snapshot(spark, master_path)
    lines = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    merged = dedup_purchase_orders(lines)
    versions = snapshot_versions(spark, master_path)
    write_snapshot(merged, master_path, (versions[-1] + 1) if versions else 0)
    return read_order_master(spark, master_path)


def read_order_master(spark: SparkSession, master_path: str) -> DataFrame:
    """The current order master with inferred lead times, in the cleaned order schema."""
    current = latest_snapshot(spark, master_path)
    if current is None:
        raise FileNotFoundError(f"no order master at {master_path}")
    return infer_lead_time(current).select(*PO_COLUMNS)
