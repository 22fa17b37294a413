"""Curated tables shared by queries: equal to those built from the feeds, and never those of other feeds."""

from __future__ import annotations

import re
import shutil

import pytest

from shelfwise.plans import queries
from shelfwise.plans.model import CURATED_SCHEMAS, CuratedData, RetailData
from shelfwise.sources.feeds import FEEDS
from tests.compare import assert_same


@pytest.fixture
def feeds(sf_small, scratch):
    for feed in FEEDS:
        shutil.copyfile(f"{sf_small}/{feed}.parquet", f"{scratch}/{feed}.parquet")
    return scratch


def test_shared_tables_follow_their_feeds(spark, feeds):
    raw, first = RetailData(spark, feeds), CuratedData(spark, feeds)
    for table in ("fact_sales", "fact_inventory", "replenishment_inputs"):
        want, got = getattr(raw, table), getattr(first, table)
        assert got.dtypes == want.dtypes
        assert_same(got.toPandas(), want.toPandas())
    names = {t.name for t in spark.catalog.listTables()}
    again = CuratedData(spark, feeds)
    assert again.fact_sales.inputFiles() == first.fact_sales.inputFiles()
    assert {t.name for t in spark.catalog.listTables()} == names

    # a feed that is written again, here without one store's sales, gets tables of its own
    sales = spark.read.parquet(f"{feeds}/sales_daily.parquet").toPandas()
    store = sales["store_id"].str.strip().str.upper()
    sales[store != store[0]].to_parquet(f"{feeds}/sales_daily.parquet", coerce_timestamps="us")
    changed = CuratedData(spark, feeds).fact_sales
    assert changed.where(changed["store_id"] == store[0]).count() == 0 < changed.count()


def test_composite_queries_read_no_raw_sales_and_join_series_in_place(spark, feeds):
    queries.reorder_policy(spark, feeds).collect()
    for query in (queries.reorder_policy, queries.store_sku_day_mart):
        plan = query(spark, feeds)._jdf.queryExecution().executedPlan().toString()
        assert "sales_daily.parquet" not in plan and "inventory_daily.parquet" not in plan
    risk = CuratedData(spark, feeds).segments._jdf.queryExecution().executedPlan().toString()
    assert "fact_inventory" in risk and not re.search(r"Exchange hashpartitioning\(store_id", risk)


def test_another_session_finds_the_tables(spark, feeds):
    first = CuratedData(spark, feeds).fact_sales
    name = next(t.name for t in spark.catalog.listTables() if t.name.split("_")[-1] in first.inputFiles()[0])
    spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    again = CuratedData(spark, feeds).fact_sales
    assert again.inputFiles() == first.inputFiles() and again.count() > 0
    assert {c.name for c in spark.catalog.listColumns(name) if c.isBucket} == {"store_id", "sku_id"}
    assert again.columns == [c.split()[0] for c in CURATED_SCHEMAS["fact_sales_store_sku_daily"].split(", ")]
