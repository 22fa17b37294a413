"""Table profiles against the files' own metadata; approximate statistics within their error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from shelfwise.plans import queries
from shelfwise.sources.feeds import FEEDS

SAMPLES = pytest.mark.parametrize("sample", ["sf0.001", "odd"])


@SAMPLES
def test_profiles(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    types = {(f, c): t for f in FEEDS for c, t in spark.read.parquet(f"{folder}/{f}.parquet").dtypes}
    want = set()
    for feed in FEEDS:
        table = pq.read_table(f"{folder}/{feed}.parquet")
        for k, name in enumerate(table.column_names):
            want.add((feed, name, k + 1, types[feed, name], table.num_rows, table.num_rows - table[name].null_count))
    got = queries.profile_tables(spark, folder).select("feed", "column_name", "position", "data_type", "rows", "non_null").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def _between_neighbours(values: np.ndarray, share: float, found: float, slack: float) -> bool:
    """Is found a value whose rank differs from the wanted one by `slack` of all values at most?"""
    values = np.sort(values)
    low, high = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right")
    return low < high and low <= share * len(values) + slack * len(values) + 1 and high >= share * len(values) - slack * len(values) - 1


@SAMPLES
def test_approximate_active_series(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    lines = queries.RetailData(spark, folder).sales_lines.select("date", "store_id", "sku_id", "units_sold").toPandas()
    selling = lines[lines["units_sold"] > 0].groupby("date", dropna=False).apply(lambda g: len(g[["store_id", "sku_id"]].drop_duplicates()), include_groups=False)
    got = {r["date"]: r["active_series"] for r in queries.approx_distinct_active_series(spark, folder).collect()}
    assert set(got) == set(lines["date"])
    assert all(abs(n - selling.get(day, 0)) <= max(1, 0.05 * selling.get(day, 0)) for day, n in got.items())
