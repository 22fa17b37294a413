"""One run's derived tables, built lazily from a folder of raw feeds.

`RetailData(spark, data_dir)` exposes every intermediate table as a property.
Each is a lazy DataFrame plan; properties are cached so that composite
queries reuse the very same sub-plans, and Spark's exchange reuse then
computes a shared shuffle (for example the sales fact feeding both the
replenishment inputs and the unit prices) once per query.

`CuratedData` has the same tables, but builds the two facts and the
replenishment inputs only once for all queries on the same feeds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import normalize_category
from shelfwise.operators.common import fetch_scalars
from shelfwise.operators import cleaning, facts, forecast, policy, replenishment, risk
from shelfwise.sources.feeds import FEEDS, RawFeeds, feed_path, read_feeds
from shelfwise.sources.files import content_tag
from shelfwise.sources.sinks import bucketed_table, tables_folder


#: Types of the curated tables, for reading them back from files that don't keep types.
CURATED_SCHEMAS = {
    "fact_sales_store_sku_daily": "date date, store_id string, sku_id string, units_sold double, revenue double, margin_proxy double, "
    "promo_flag int, holiday_flag int, day_of_week int, outlier_flag boolean",
    "fact_inventory_store_sku_daily": "date date, store_id string, sku_id string, on_hand_units double, stockout_flag int, days_of_cover double",
    "replenishment_inputs_store_sku": "store_id string, sku_id string, avg_daily_demand double, demand_std_dev double, lead_time_days double, "
    "service_level_target double, reorder_point double, safety_stock double, recommended_order_qty double",
}

#: Raise it when the content of a curated table changes, so that tables written before are not read any more.
CURATED_VERSION = 1


class RetailData:
    """Raw feeds of `data_dir` and the tables derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, feeds: RawFeeds | None = None):
        if feeds is None:
            if data_dir is None:
                raise ValueError("give data_dir or feeds")
            feeds = read_feeds(spark, data_dir)
        self.spark = spark
        self.feeds = feeds

    # cleaned feeds
    @cached_property
    def calendar(self) -> DataFrame:
        return cleaning.clean_calendar(self.feeds.calendar)

    @cached_property
    def stores(self) -> DataFrame:
        return cleaning.clean_stores(self.feeds.stores)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.feeds.products)

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return cleaning.clean_purchase_orders(self.feeds.purchase_orders)

    @cached_property
    def sales_lines(self) -> DataFrame:
        return cleaning.clean_sales_lines(self.feeds.sales_daily)

    @cached_property
    def inventory_readings(self) -> DataFrame:
        return cleaning.clean_inventory_readings(self.feeds.inventory_daily)

    # table-wide bounds, from one scan of the cleaned lines
    @cached_property
    def sales_extent(self) -> facts.GridExtent:
        return facts.grid_extent(self.sales_lines)

    @cached_property
    def inventory_extent(self) -> facts.GridExtent:
        return facts.grid_extent(self.inventory_readings)

    @cached_property
    def sales_bounds(self):
        """Earliest and latest sales date, fetched once: the sales fact's date range."""
        return self.sales_extent.bounds

    @cached_property
    def inventory_bounds(self):
        """Earliest and latest stock date, fetched once: the stock fact's date range."""
        return self.inventory_extent.bounds

    @property
    def sales_max_date(self):
        """Latest sales date: also the sales fact's latest date (a literal)."""
        return self.sales_bounds["hi"]

    @property
    def inventory_max_date(self):
        """Latest stock date: also the stock fact's latest date (a literal)."""
        return self.inventory_bounds["hi"]

    # curated tables
    @cached_property
    def fact_sales(self) -> DataFrame:
        b = self.sales_bounds
        return facts.fact_sales(self.sales_lines, self.calendar, self.products, b["lo"], b["hi"], self.sales_extent.partitions)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        b = self.inventory_bounds
        return facts.fact_inventory(
            self.inventory_readings, self.sales_lines, min_date=b["lo"], max_date=b["hi"],
            sales_max_date=self.sales_max_date, partitions=self.inventory_extent.partitions,
        )

    @cached_property
    def replenishment_inputs(self) -> DataFrame:
        return replenishment.replenishment_inputs(
            self.fact_sales, self.purchase_orders, self.products, as_of=self.sales_max_date
        )

    # forecasting
    @cached_property
    def backtest(self) -> DataFrame:
        return forecast.forecast_backtest(self.fact_sales, max_date=self.sales_max_date)

    @cached_property
    def forecast_errors(self) -> DataFrame:
        return forecast.forecast_errors(self.backtest)

    # risk and policy
    @cached_property
    def segments(self) -> DataFrame:
        return risk.risk_segment(self.fact_inventory, self.replenishment_inputs)

    @cached_property
    def latest_segments(self) -> DataFrame:
        return risk.latest_positions(self.segments, self.inventory_max_date)

    @cached_property
    def top_categories(self) -> DataFrame:
        return risk.top_stockout_categories(self.segments)

    @cached_property
    def store_contribution(self) -> DataFrame:
        return risk.store_contribution(self.segments, self.top_categories)

    @cached_property
    def policy(self) -> DataFrame:
        return policy.reorder_policy(self.replenishment_inputs, self.fact_inventory, self.fact_sales)

    @cached_property
    def impact(self) -> DataFrame:
        return policy.policy_impact(self.policy)

    # category keys from the catalog
    def product_category(self, category_key=normalize_category) -> DataFrame:
        """(sku_id, category) from each SKU's first catalog row, with the given key rule."""
        cat = cleaning.first_product_per_sku(
            cleaning.clean_products(self.feeds.products, category_key)
        )
        return cat.select("sku_id", "category")

    def with_product_category(self, df: DataFrame, category_key=normalize_category) -> DataFrame:
        """Replace or add `category` by the SKU's catalog category (`unknown` without one)."""
        cats = self.product_category(category_key).withColumnRenamed("category", "_pc")
        out = df.join(cats, "sku_id", "left").withColumn(
            "category", F.coalesce(F.col("_pc"), F.lit("unknown"))
        )
        return out.drop("_pc")


class _FactsToStore(RetailData):
    """Both facts in equally many partitions: as many as the larger one needs, one for each bucket."""

    @cached_property
    def _extents(self) -> list[facts.GridExtent]:
        found = [facts.grid_extent(self.sales_lines), facts.grid_extent(self.inventory_readings)]
        most = max(extent.partitions for extent in found)
        return [extent._replace(partitions=most) for extent in found]

    @property
    def sales_extent(self) -> facts.GridExtent:
        return self._extents[0]

    @property
    def inventory_extent(self) -> facts.GridExtent:
        return self._extents[1]


class CuratedData(RetailData):
    """The same tables, with the curated ones read from tables bucketed by series.

    The first query that needs a curated table writes it to the shared folder,
    under a name made from the feeds' files.  Feeds that change get new tables;
    those of earlier feeds stay until someone removes them.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        tag = content_tag(spark, [feed_path(spark, data_dir, feed) for feed in FEEDS])
        self._folder = f"{tables_folder(spark, data_dir)}/curated-{CURATED_VERSION}-{tag}"
        self._raw = _FactsToStore(spark, feeds=self.feeds)

    def _curated(self, name: str, build) -> DataFrame:
        buckets = lambda: self._raw.sales_extent.partitions
        return bucketed_table(self.spark, self._folder, name, ["store_id", "sku_id"], CURATED_SCHEMAS[name], build, buckets)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._curated("fact_sales_store_sku_daily", lambda: self._raw.fact_sales)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return self._curated("fact_inventory_store_sku_daily", lambda: self._raw.fact_inventory)

    @cached_property
    def replenishment_inputs(self) -> DataFrame:
        return self._curated("replenishment_inputs_store_sku", lambda: super(CuratedData, self).replenishment_inputs)

    # each fact covers its feed's whole date range
    @cached_property
    def sales_bounds(self):
        return fetch_scalars(self.fact_sales, lo=F.min("date"), hi=F.max("date"))

    @cached_property
    def inventory_bounds(self):
        return fetch_scalars(self.fact_inventory, lo=F.min("date"), hi=F.max("date"))
