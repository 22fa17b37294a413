"""Tasks hold a bounded number of rows: more partitions, not larger ones, for longer feeds."""

from __future__ import annotations

import re
import shutil

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import facts
from shelfwise.plans import queries, streams, supply
from shelfwise.plans.model import CuratedData

SHUFFLE_PARTITIONS = 8  # of the test session


@pytest.fixture(autouse=True)
def small_partitions(monkeypatch):
    monkeypatch.setattr(facts, "PARTITION_ROWS", 250)


@pytest.fixture
def feeds(sf_small, scratch):
    """A copy of the feeds, so that their curated tables are written in this test."""
    return shutil.copytree(sf_small, f"{scratch}/feeds", copy_function=shutil.copyfile)


def _filled(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def _buckets(df) -> int:
    return int(re.search(r"-(\d+)-\w+/[^/]+$", df.inputFiles()[0])[1])


def test_stock_and_sales_share_buckets_for_segments(spark, feeds):
    r = CuratedData(spark, feeds)
    assert _buckets(r.fact_inventory) == _buckets(r.fact_sales) == _buckets(r.replenishment_inputs) > SHUFFLE_PARTITIONS

def test_mart(spark, feeds):
    assert _filled(queries.store_sku_day_mart(spark, feeds)) > SHUFFLE_PARTITIONS

def test_forward_forecast_stays_in_the_buckets(spark, feeds):
    queries.forward_forecast(spark, feeds)
    plan = queries.replenishment_planner_view(spark, feeds)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(store_id#\d+, sku_id#\d+, date", plan)

def test_segments_fill_the_buckets(spark, feeds):
    assert _filled(CuratedData(spark, feeds).segments) > SHUFFLE_PARTITIONS


def test_buckets_grow_with_the_sales_fact(spark, feeds):
    sales = CuratedData(spark, feeds).fact_sales
    assert _buckets(sales) * facts.PARTITION_ROWS >= sales.count()

def test_incremental_fact(spark, feeds):
    streams.refresh_fact_sales_incremental(spark, feeds, batches=1)
    daily = spark.read.parquet(f"{streams._state(spark, 'fact_refresh', feeds)}/daily/v=0")
    assert len(daily.inputFiles()) > SHUFFLE_PARTITIONS

def test_stock_fact(spark, sf_small):
    assert _filled(queries.build_fact_inventory(spark, sf_small)) > SHUFFLE_PARTITIONS

def test_stockout_episodes(spark, sf_small):
    assert _filled(supply.stockout_duration(spark, sf_small)) > SHUFFLE_PARTITIONS

def test_sales_fact(spark, sf_small):
    assert _filled(queries.build_fact_sales(spark, sf_small)) > SHUFFLE_PARTITIONS
