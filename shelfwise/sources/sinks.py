"""Writing and reading curated tables, and the shared folder jobs write into."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.files import CSV_OPTIONS, CSV_READ_OPTIONS, full_path, names_in, path_exists

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs write curated tables and cut lineage there.  On a local master with no
    setting, a fresh folder is created and registered; on a cluster the setting
    must exist, because a machine-local folder is not visible to executors.
    """
    path = spark.conf.get(_CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="shelfwise-")
        spark.conf.set(_CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def input_tag(spark: SparkSession, data_dir: str) -> str:
    """A short name for the folder of feeds that a table was made from."""
    return hashlib.sha1(full_path(spark, data_dir).encode()).hexdigest()[:12]


def tables_folder(spark: SparkSession, data_dir: str) -> str:
    """Default folder, in the shared one, for tables made from the feeds in `data_dir`."""
    return os.path.join(shared_dir(spark), "shelfwise", "tables", input_tag(spark, data_dir))


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write a curated table; `overwrite` replaces it completely.

    CSV output is compressed, has a header row and keeps every text; `read_table` restores it.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        w.format(fmt).save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a curated table written by `write_table`, with an optional declared schema.

    CSV has no types: without a schema all its columns are text.  With one, a
    header that doesn't match it is an error.
    """
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    if fmt == "csv":
        return r.options(**CSV_READ_OPTIONS, enforceSchema=False).csv(path)
    if fmt == "parquet":
        return r.parquet(path)
    return r.format(fmt).load(path)


def bucketed_table(
    spark: SparkSession, folder: str, name: str, keys: list[str], schema: str, build: Callable[[], DataFrame], number: Callable[[], int]
) -> DataFrame:
    """The Parquet table `name` in `folder`, bucketed by `keys`; built and written first if it isn't there yet.

    Joins and groupings by the keys then need no shuffle.  A task reads one
    bucket, so their `number` has to grow with the table; it is asked for only
    when the table is written.  A
    write that was stopped leaves a folder without a success mark, which is
    never read; two jobs that write at once leave two equal tables.
    """
    pattern = re.compile(rf"{name}-(\d+)-(\w+)")
    for found in sorted(names_in(spark, folder)):
        match = pattern.fullmatch(found)
        if match and path_exists(spark, f"{folder}/{found}/_SUCCESS"):
            buckets, tag = match.groups()
            break
    else:
        buckets, tag = number(), uuid.uuid4().hex
        found = f"{name}-{buckets}-{tag}"
        writer = build().write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
        writer.option("path", f"{folder}/{found}").saveAsTable(f"{name}_{tag}")
    # The catalog of another session doesn't know the table yet.
    listed = ", ".join(keys)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name}_{tag} ({schema}) USING parquet "
        f"CLUSTERED BY ({listed}) SORTED BY ({listed}) INTO {buckets} BUCKETS LOCATION '{folder}/{found}'"
    )
    return spark.table(f"{name}_{tag}")
