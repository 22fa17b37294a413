"""Feeds as files without row positions, and feeds that must stop a run."""

from __future__ import annotations

import datetime
import os

import pandas as pd
import pytest

from shelfwise.plans import curate, queries
from shelfwise.sources.checks import FeedValidationError
from shelfwise.sources.feeds import FEEDS, feed_path, read_feed
from shelfwise.sources.files import CSV_OPTIONS
from shelfwise.sources.sinks import read_table, write_table
from tests.compare import assert_same


def test_csv_rows_without_positions_keep_file_order(spark, scratch):
    # Made-up catalog: the first listing of a SKU wins.
    with open(f"{scratch}/products.csv", "w") as f:
        f.write('sku_id,category,price\nK1,"Home, ""big""\nsize",2.5\nK1,other,9\n')
    feed = read_feed(spark, feed_path(spark, f"file://{scratch}", "products"), "products")
    rows = feed.orderBy("_seq").collect()
    assert [(r["category"], r["price"]) for r in rows] == [('Home, "big"\nsize', 2.5), ("other", 9.0)]


def test_several_files_without_positions_are_refused(spark, scratch):
    spark.range(4).selectExpr("string(id) AS store_id").repartition(2).write.parquet(f"{scratch}/stores.parquet")
    with pytest.raises(ValueError, match="stores"):
        queries.clean_stores(spark, scratch)


def test_curation_names_every_invalid_feed(spark, scratch):
    for name, header in {
        "sales_daily": "date,store_id,sku_id", "inventory_daily": "date,store_id,sku_id,on_hand_close",
        "calendar": "date", "products": "sku_id", "stores": "store_id", "purchase_orders": "store_id,sku_id",
    }.items():
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(header + "\n" + ",".join("2026-01-01" for _ in header.split(",")) * (name != "stores") + "\n")
    with pytest.raises(FeedValidationError, match="sales_daily.*stores"):
        curate.curate_retail_tables(spark, scratch)


# Made-up texts that a careless CSV export would change.
ODD_TEXTS = ["plain", 'a "quoted" text', '"', "a,b", "two\nlines", "two\r\nlines", "\r", " padded ", "\t", "", None, "#no comment", "back\\slash", 'a\\"b', "'", "NaN", "null", "é日本"]


@pytest.mark.parametrize("fmt", ["csv", "parquet", "json"])
def test_tables_come_back_from_files_as_they_were(spark, scratch, fmt):
    rows = [(k, t, k / 3 if k % 4 else None, k % 2 == 0, datetime.date(2026, 1, 1 + k), t) for k, t in enumerate(ODD_TEXTS)]
    schema = "n int, text string, part double, flag boolean, day date, last string"
    write_table(spark.createDataFrame(rows, schema).repartition(3), f"{scratch}/t", fmt)
    assert sorted(map(tuple, read_table(spark, f"{scratch}/t", fmt, schema).collect())) == rows


def test_reloading_with_another_header_is_refused(spark, scratch):
    write_table(spark.createDataFrame([(1, 2)], "a int, b int"), f"{scratch}/t", "csv")
    with pytest.raises(Exception, match="header"):
        read_table(spark, f"{scratch}/t", "csv", "b int, a int").collect()


def test_files_of_a_folder_follow_each_other_by_name(spark, scratch):
    rows = spark.range(60).selectExpr("id", "concat('ST', id) AS store_id", "repeat('x', int(100 * (id % 7))) AS region")
    rows.repartitionByRange(5, "id").sortWithinPartitions("id").drop("id").write.options(**CSV_OPTIONS).csv(f"{scratch}/stores.csv")
    feed = read_feed(spark, feed_path(spark, scratch, "stores"), "stores")
    assert [r["store_id"] for r in feed.orderBy("_seq").collect()] == [f"ST{k}" for k in range(60)]


def test_curated_files_equal_tables_built_directly(spark, sf_small, scratch):
    """Feeds as CSV and JSON without row positions give the same curated tables, also after reloading."""
    for feed in FEEDS:
        table = pd.read_parquet(f"{sf_small}/{feed}.parquet")
        if "_seq" in table:
            table = table.sort_values("_seq").drop(columns="_seq")
        if feed == "products":
            table.to_json(f"{scratch}/{feed}.json", orient="records")
        else:
            table.to_csv(f"{scratch}/{feed}.csv", index=feed == "stores")  # some exports add an index column
    overview = curate.curate_files(spark, scratch, f"{scratch}/out")
    direct = [queries.build_fact_sales, queries.build_fact_inventory, queries.build_replenishment_inputs]
    loaded = curate.load_curated(spark, f"{scratch}/out", "csv")
    for query, (name, table) in zip(direct, loaded.items()):
        want = query(spark, sf_small)
        assert table.dtypes == want.select(table.columns).dtypes, name
        assert_same(table.toPandas(), want.select(table.columns).toPandas())
    assert_same(overview.toPandas(), curate.series_overview(dict(zip(loaded, (q(spark, sf_small) for q in direct)))).toPandas())


def test_csv_tables_take_less_room_than_their_text(spark, scratch):
    rows = spark.range(20_000).selectExpr("DATE'2026-01-05' AS date", "'ST000001' AS store_id", "id % 7 AS units_sold").coalesce(1)
    write_table(rows, f"{scratch}/t", "csv")
    assert sum(os.path.getsize(f"{scratch}/t/{f}") for f in os.listdir(f"{scratch}/t")) < 20_000 * len("2026-01-05,ST000001,0") / 4
    back = read_table(spark, f"{scratch}/t", "csv", "date date, store_id string, units_sold long")
    assert back.groupBy().sum("units_sold").first()[0] == sum(i % 7 for i in range(20_000))
