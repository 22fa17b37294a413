"""Keyed Parquet tables updated in place by partition, and versioned snapshots.

`upsert_by_partition` replaces rows by key inside the date partitions a batch
touches and rewrites only those partitions (dynamic partition overwrite).
The new partition contents are written beside the table first, as one complete
version; a write that was stopped halfway is repeated from there by the next
job that opens the table, so no partition is ever lost.  `write_snapshot` /
`latest_snapshot` keep whole-table
versions for small masters whose every row may change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.files import names_in, path_exists, remove_folder


def table_exists(spark: SparkSession, path: str, partition_col: str = "date") -> bool:
    """Whether the table at `path` holds anything, after completing a write that was stopped.

    Leftovers of a first write that never got as far as a complete version don't count.
    """
    _finish_upsert(spark, path, partition_col)
    return path_exists(spark, path + "/_SUCCESS")


def _finish_upsert(spark: SparkSession, path: str, partition_col: str) -> None:
    """Put the newest complete version of changed partitions in the table, unless that is done."""
    staged, done = snapshot_versions(spark, f"{path}_changes"), snapshot_versions(spark, f"{path}_done")
    if not staged or done and staged[-1] <= done[-1]:
        return
    (
        spark.read.parquet(f"{path}_changes/v={staged[-1]}")
        .repartition(partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if done else "static")
        .partitionBy(partition_col)
        .parquet(path)
    )
    write_snapshot(spark.range(1), f"{path}_done", staged[-1])


def upsert_by_partition(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
    keep_existing: Column | None = None,
) -> None:
    """Merge `batch` rows into the table at `path`, replacing rows with the same key.

    Only partitions named by `batch` are rewritten, and rows are never
    deleted, so every rewritten partition keeps at least its incoming rows.
    `keep_existing`, a condition over `_old_*` and `_new_*` columns of a
    conflicting pair, keeps the stored row instead of the batch row when true
    (for example, a higher `_seq` already stored).
    """
    spark = batch.sparkSession
    cols = batch.columns
    touched = batch.select(partition_col).distinct()
    exists = table_exists(spark, path, partition_col)
    if not exists:
        merged = batch
    else:
        stored = spark.read.parquet(path).select(*cols)
        stored = stored.join(F.broadcast(touched), partition_col, "left_semi").select(*cols)
        incoming = batch
        if keep_existing is not None:
            old = stored.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in cols if c not in keys])
            new = batch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols if c not in keys])
            pair = new.join(old, list(keys), "inner")
            blocked = pair.where(keep_existing).select(*keys)
            incoming = batch.join(blocked, list(keys), "left_anti")
        kept = stored.join(incoming.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(incoming.select(*cols))
    used = [int(name[2:]) for kind in ("changes", "done") for name in names_in(spark, f"{path}_{kind}") if name.startswith("v=")]
    version = max(used, default=-1) + 1
    write_snapshot(merged, f"{path}_changes", version)
    _finish_upsert(spark, path, partition_col)
    remove_folder(spark, f"{path}_changes/v={version}")


def read_keyed_table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a table written by `upsert_by_partition` with its columns in `columns` order."""
    return spark.read.parquet(path).select(*columns)


def snapshot_versions(spark: SparkSession, path: str) -> list[int]:
    """Completed snapshot versions under `path`, ascending."""
    out = []
    for name in names_in(spark, path):
        if name.startswith("v=") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest completed snapshot, or None."""
    versions = snapshot_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path}/v={versions[-1]}")


def write_snapshot(df: DataFrame, path: str, version: int) -> None:
    """Write `df` as snapshot `version`; readers see it once its _SUCCESS marker exists."""
    df.write.mode("overwrite").parquet(f"{path}/v={version}")
