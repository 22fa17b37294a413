"""Streaming and incremental jobs end equal to their batch counterparts, across stops and replays."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, facts
from shelfwise.plans import streams
from shelfwise.plans.model import RetailData
from shelfwise.sources.feeds import feed_path, read_feed
from shelfwise.streaming import incremental, inventory, orders, sales, tables
from tests.compare import assert_same


def _land(df, folder, column, parts):
    """Write `df` as `parts` landing files, in `column` order (one file per slice)."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(column)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def _slices(folder):
    return sorted(os.path.join(folder, d) for d in os.listdir(folder) if d.startswith("part"))


def test_sales_stream_resumes_without_loss_or_double_count(spark, sf_odd, scratch):
    raw = read_feed(spark, feed_path(spark, sf_odd, "sales_daily"), "sales_daily")
    staged = os.path.join(scratch, "staged")
    _land(raw, staged, "loaded_at", 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    parts = _slices(staged)
    # First two slices land, the job runs and stops; then the rest land and it resumes.
    for p in parts[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    sales.ingest_sales_stream(spark, landing + "/*", table, ckpt, max_files_per_trigger=1)
    for p in parts[2:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    sales.ingest_sales_stream(spark, landing + "/*", table, ckpt, max_files_per_trigger=1)
    # A rerun with nothing new changes nothing.
    sales.ingest_sales_stream(spark, landing + "/*", table, ckpt)
    got = sales.read_daily_sales(spark, table).toPandas()
    lines = cleaning.clean_sales_lines(raw)
    want = lines.groupBy("date", "store_id", "sku_id").agg(
        F.sum(F.coalesce("units_sold", F.lit(0.0))).alias("units_sold"), F.count(F.lit(1)).alias("lines_received")
    ).toPandas()
    assert_same(got, want)


def test_inventory_stream_keeps_highest_seq_and_alerts(spark, sf_odd, scratch):
    raw = read_feed(spark, feed_path(spark, sf_odd, "inventory_daily"), "inventory_daily")
    staged = os.path.join(scratch, "staged")
    # Land in descending _seq order, so later files carry older readings.
    _land(raw, staged, F.col("_seq").desc(), 3)
    snap, alerts = os.path.join(scratch, "snap"), os.path.join(scratch, "alerts")
    inventory.stream_stockout_alerts(
        spark, staged + "/*", snap, alerts, os.path.join(scratch, "events"), os.path.join(scratch, "ckpt"),
        max_files_per_trigger=1,
    )
    got = inventory.read_snapshot(spark, snap).toPandas()
    want = cleaning.clean_inventory_readings(raw).groupBy("date", "store_id", "sku_id").agg(
        F.max_by("on_hand_close", "_seq").alias("on_hand_close"), F.max("_seq").alias("_seq")
    )
    assert_same(got, want.toPandas())
    got_alerts = inventory.read_alerts(spark, alerts).toPandas()
    assert_same(got_alerts, want.where(F.col("on_hand_close") == 0).drop("on_hand_close").toPandas())


def test_order_master_merge_is_idempotent(spark, sf_odd, scratch):
    raw = read_feed(spark, feed_path(spark, sf_odd, "purchase_orders"), "purchase_orders")
    master = os.path.join(scratch, "master")
    mid = raw.agg(F.percentile_approx("_seq", 0.5)).first()[0]
    first = raw.where(F.col("_seq") <= mid)
    second = raw.where(F.col("_seq") > mid)  # merged before the earlier lines
    orders.merge_purchase_orders(spark, master, second)
    orders.merge_purchase_orders(spark, master, first)
    got = orders.merge_purchase_orders(spark, master, first).toPandas()
    assert_same(got, cleaning.clean_purchase_orders(raw).toPandas())


def test_incremental_fact_equals_full_build(spark, sf_small, scratch):
    r = RetailData(spark, sf_small)
    raw = r.feeds.sales_daily
    state = os.path.join(scratch, "state")
    qs = raw.agg(F.percentile_approx(F.col("loaded_at").cast("long"), [0.3, 0.7], 1000)).first()[0]
    cuts = [None, *qs, None]
    for i in range(3):
        part = raw
        if cuts[i] is not None:
            part = part.where(F.col("loaded_at").cast("long") > cuts[i])
        if cuts[i + 1] is not None:
            part = part.where(F.col("loaded_at").cast("long") <= cuts[i + 1])
        incremental.refresh_fact_sales(spark, state, part, i, r.calendar, r.products)
        if i == 0:
            oldest = part
        if i == 1:  # replaying a batch changes nothing
            incremental.refresh_fact_sales(spark, state, part, i, r.calendar, r.products)
    incremental.refresh_fact_sales(spark, state, oldest, 0, r.calendar, r.products)  # nor does an old one
    got = incremental.read_refreshed_fact(spark, state).toPandas()
    assert_same(got, facts.fact_sales(r.sales_lines, r.calendar, r.products).toPandas())


def test_refresh_applies_lines_that_land_after_a_finished_run(spark, sf_small, scratch):
    feeds = os.path.join(scratch, "feeds")
    os.makedirs(feeds)
    for name in ("stores", "products", "calendar", "purchase_orders", "inventory_daily"):
        os.symlink(os.path.join(sf_small, f"{name}.parquet"), os.path.join(feeds, f"{name}.parquet"))
    lines = spark.read.parquet(os.path.join(sf_small, "sales_daily.parquet"))
    cut = lines.agg(F.percentile_approx(F.col("loaded_at").cast("long"), 0.8, 1000)).first()[0]
    early = F.col("loaded_at").cast("long") <= cut
    landing = os.path.join(feeds, "sales_daily.parquet")
    lines.where(early).write.parquet(landing)
    streams.refresh_fact_sales_incremental(spark, feeds, batches=2).count()
    lines.where(~early).write.mode("append").parquet(landing)
    got = streams.refresh_fact_sales_incremental(spark, feeds, batches=2).toPandas()
    r = RetailData(spark, sf_small)
    assert_same(got, facts.fact_sales(r.sales_lines, r.calendar, r.products).toPandas())


def test_new_day_leaves_untouched_series_in_place_and_lines_of_the_last_load_time_count(spark, scratch):
    """Made-up lines: a second load brings a new day for one series, a third one more line with the same load time."""
    calendar = spark.createDataFrame([(datetime.date(2026, 1, d), d % 7, d % 2, 0) for d in range(5, 12)], "date date, day_of_week int, promo_flag int, holiday_flag int")
    products = spark.createDataFrame([(f"SKU{k}", 2.0, 1.0, k) for k in range(40)], "sku_id string, price double, cost double, _seq long")
    schema = "date string, store_id string, sku_id string, units_sold string, true_demand_units string, loaded_at timestamp"

    def line(day, sku, units, hour):
        return f"2026-01-{day:02d}", "ST1", f"SKU{sku}", str(units), None, datetime.datetime(2026, 1, 12, hour)

    loads = [[line(5 + k % 3, k, k, 1) for k in range(40)], [line(9, 7, 5, 2)], [line(9, 7, 5, 2), line(9, 8, 1, 2)]]
    state, landed, before = os.path.join(scratch, "state"), [], {}
    for batch, load in enumerate(loads):
        landed += load
        feed = spark.createDataFrame(landed, schema)
        new = incremental.lines_to_merge(spark, state, feed)
        assert new.count() == len(load)
        incremental.refresh_fact_sales(spark, state, new, batch, calendar, products)
        assert_same(incremental.read_refreshed_fact(spark, state).toPandas(), facts.fact_sales(cleaning.clean_sales_lines(feed), calendar, products).toPandas())
        files = {os.path.join(folder, f) for folder, _, names in os.walk(os.path.join(state, "fact")) for f in names if f.endswith(".parquet")}
        if batch == 1:  # most files of the first load are still there
            assert len(before - files) == 1 and len(files - before) > 1
        before = files
    assert incremental.lines_to_merge(spark, state, feed).count() == 0


def test_stopped_table_write_is_completed(spark, scratch):
    table = os.path.join(scratch, "table")
    rows = spark.createDataFrame([("a", 1, "2026-01-05"), ("b", 2, "2026-01-06")], "k string, n int, date string")
    rows = rows.withColumn("date", F.col("date").cast("date"))
    # A first write that stopped early leaves a folder without any complete version.
    os.makedirs(os.path.join(table, "date=2026-01-05"))
    assert not tables.table_exists(spark, table)
    tables.upsert_by_partition(rows, table, ["k", "date"], "date")
    # The next one stops after its version is complete, with a partition already taken away.
    tables.write_snapshot(rows.where("k = 'a'").withColumn("n", F.lit(5)), table + "_changes", 1)
    os.rename(os.path.join(table, "date=2026-01-05"), os.path.join(scratch, "taken"))
    assert tables.table_exists(spark, table)
    got = {(r.k, r.n) for r in tables.read_keyed_table(spark, table, ["k", "n"]).collect()}
    assert got == {("a", 5), ("b", 2)}


def test_replayed_batch_keeps_its_alert_events(spark, scratch):
    landing, events = os.path.join(scratch, "landing"), os.path.join(scratch, "events")
    columns = "date string, store_id string, sku_id string, on_hand_close string, loaded_at timestamp, _seq bigint"
    spark.createDataFrame([("2026-01-05", "ST000001", "SKU00001", "0", None, 1)], columns).write.parquet(landing)
    paths = [os.path.join(scratch, name) for name in ("snapshot", "alerts")]
    for checkpoint in ("first", "again"):  # a fresh checkpoint replays batch 0
        inventory.stream_stockout_alerts(spark, landing, *paths, events, os.path.join(scratch, checkpoint))
        assert [(r.status, r.batch_id) for r in spark.read.parquet(events).collect()] == [("raised", 0)]
