"""Helpers for table-wide values: fetched once as literals, or attached as one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fetch_scalars(df: DataFrame, **aggs: Column) -> dict[str, Column]:
    """Evaluate table-wide aggregates in one small job and return them as literals.

    For bounds such as the latest date: a literal keeps later plans free of
    repeated subqueries and lets date filters reach the scan.  Only the single
    aggregate row reaches the driver.
    """
    agg = df.agg(*[c.alias(n) for n, c in aggs.items()])
    types = dict(agg.dtypes)
    row = agg.first()
    return {n: F.lit(None if row is None else row[n]).cast(types[n]) for n in aggs}


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of `df`.

    `one_row` must be a global aggregate (exactly one row); it is broadcast,
    so this is a map-side lookup, not a pairing of two tables.
    """
    return df.join(F.broadcast(one_row), how="cross")
