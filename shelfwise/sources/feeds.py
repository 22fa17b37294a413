"""The raw retail feeds: declared schemas and readers.

Feeds arrive as text the way the chain's exports deliver them (CSV files, a
JSON array for the catalog, or Parquet with text columns).  Readers never infer
types: every feed has a declared schema, and the cleaning operators parse text
into typed values.  `_seq` is a feed's row position where "first" or "last"
matters; a feed that lacks it is numbered in file order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.files import CSV_READ_OPTIONS, path_exists

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "stores": _schema(
        ("store_id", _S), ("region", _S), ("city_tier", _S), ("store_size", _S), ("_seq", _L)
    ),
    "products": _schema(
        ("sku_id", _S), ("category", _S), ("price", _D), ("cost", _D),
        ("shelf_life_days", _D), ("moq_units", _D), ("_seq", _L),
    ),
    "calendar": _schema(
        ("date", _S), ("day_of_week", _S), ("is_weekend", _S), ("promo_flag", _S),
        ("holiday_flag", _S), ("_seq", _L),
    ),
    "purchase_orders": _schema(
        ("po_id", _S), ("order_date", _S), ("store_id", _S), ("sku_id", _S),
        ("order_qty", _S), ("lead_time_days", _S), ("expected_receipt_date", _S), ("_seq", _L),
    ),
    "sales_daily": _schema(
        ("date", _S), ("store_id", _S), ("sku_id", _S), ("units_sold", _S),
        ("true_demand_units", _S), ("loaded_at", T.TimestampType()),
    ),
    "inventory_daily": _schema(
        ("date", _S), ("store_id", _S), ("sku_id", _S), ("on_hand_close", _S), ("_seq", _L)
    ),
    "goods_receipts": _schema(
        ("receipt_id", _L), ("po_id", _S), ("received_date", _S), ("received_qty", _S),
        ("final_delivery", _S), ("_seq", _L),
    ),
    "case_packs": _schema(("sku_id", _S), ("units_per_case", _D), ("_seq", _L)),
    "shelf_capacity": _schema(("store_id", _S), ("sku_id", _S), ("max_store_capacity", _S), ("_seq", _L)),
}

# The feeds that every run needs; the others serve ordering only.
FEEDS: tuple[str, ...] = (
    "sales_daily", "inventory_daily", "calendar", "products", "stores", "purchase_orders",
)

# Columns a run cannot do without, per feed.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "sales_daily": ("date", "store_id", "sku_id", "units_sold"),
    "inventory_daily": ("date", "store_id", "sku_id", "on_hand_close"),
    "calendar": ("date",),
    "products": ("sku_id",),
    "stores": ("store_id",),
    "purchase_orders": ("store_id", "sku_id"),
}

# The column holding each feed's date, where it has one.
DATE_COLUMN: dict[str, str | None] = {
    "sales_daily": "date",
    "inventory_daily": "date",
    "calendar": "date",
    "products": None,
    "stores": None,
    "purchase_orders": None,
}

_EXTENSIONS = (".parquet", ".csv", ".json")


def feed_path(spark: SparkSession, data_dir: str, feed: str) -> str:
    """Locate `<feed>.parquet|.csv|.json` in `data_dir`; raise if none exists."""
    for ext in _EXTENSIONS:
        p = f"{data_dir.rstrip('/')}/{feed}{ext}"
        if path_exists(spark, p):
            return p
    raise FileNotFoundError(f"feed {feed!r} not found in {data_dir}")


def _read_any(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read
    if path.endswith(".csv"):
        # CSV is text: read every column as a string by header name.
        df = reader.options(**CSV_READ_OPTIONS).csv(path)
        # Export tools add index columns named "Unnamed: 0"; Spark names blank headers _c<n>.
        return df.drop(*[c for c in df.columns if re.match(r"unnamed|_c\d+$", c, re.IGNORECASE)])
    if path.endswith(".json"):
        # Only the names are looked up; values stay text until they are cast to the declared types.
        return reader.options(multiLine=True, primitivesAsString=True).json(path)
    return reader.parquet(path)


def _row_position(df: DataFrame, path: str, feed: str) -> Column:
    """Each row's place in its feed: files by name, rows as they stand in their file."""
    place = F.monotonically_increasing_id()
    files = sorted(df.inputFiles())
    if len(files) < 2:
        return place
    if path.endswith(".parquet"):
        raise ValueError(f"feed {feed!r} lacks _seq, and rows of several Parquet files have no order")
    # A text file is read whole by one task, whose rows count up in the lower 33 bits.
    file = F.array_position(F.array(*map(F.lit, files)), F.input_file_name())
    return F.shiftleft(file, 33) + place.bitwiseAND(F.lit((1 << 33) - 1))


def read_feed(spark: SparkSession, path: str, feed: str, declared: bool = True) -> DataFrame:
    """Read one raw feed.

    With `declared=True` the result has exactly the feed's declared columns and
    types: present columns are cast (text stays text), absent optional columns
    are NULL.  An absent `_seq` is the row's position in the feed; CSV and JSON
    feeds may be folders, whose files follow each other by name.  With `declared=False` the feed
    is returned as read.
    """
    df = _read_any(spark, path)
    if not declared:
        return df
    schema = FEED_SCHEMAS[feed]
    if "_seq" in schema.names and "_seq" not in df.columns:
        df = df.withColumn("_seq", _row_position(df, path, feed))
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class RawFeeds:
    """The raw feeds of one run, as lazy DataFrames opened on first use."""

    def __init__(self, opener=None, **frames: DataFrame):
        self._opener = opener
        self._frames = dict(frames)

    def get(self, feed: str) -> DataFrame:
        if feed not in self._frames:
            if self._opener is None:
                raise KeyError(feed)
            self._frames[feed] = self._opener(feed)
        return self._frames[feed]

    def __getattr__(self, feed: str) -> DataFrame:
        if feed.startswith("_"):
            raise AttributeError(feed)
        if feed not in FEED_SCHEMAS:
            raise AttributeError(feed)
        return self.get(feed)


def read_feeds(spark: SparkSession, data_dir: str, declared: bool = True) -> RawFeeds:
    """The feeds of `data_dir` (`<feed>.parquet`, `.csv` or `.json`), each read on first use."""
    return RawFeeds(lambda f: read_feed(spark, feed_path(spark, data_dir, f), f, declared))
