"""Per-series replenishment inputs: demand statistics, lead time, service level,
safety stock, reorder point and a cycle order quantity.

Series-level tables grow with stores x SKUs, so they are never force-broadcast;
they join on the series key, which the facts are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import normal_quantile, rnd
from shelfwise.operators import SERIES
from shelfwise.operators.common import fetch_scalars
from shelfwise.operators.cleaning import first_product_per_sku, trailing_window

K = list(SERIES)

# Target service level per normalized product category; any other key gets the default.
SERVICE_LEVELS: dict[str, float] = {
    "dairy": 0.95,
    "grocery": 0.97,
    "snacks": 0.96,
    "beverages": 0.96,
    "home_care": 0.94,
    "personal_care": 0.94,
}
DEFAULT_SERVICE_LEVEL = 0.95
DEFAULT_LEAD_TIME_DAYS = 3.0
DEMAND_WINDOW_DAYS = 56
ORDER_CYCLE_DAYS = 28


def demand_stats(fact: DataFrame, days: int = DEMAND_WINDOW_DAYS, as_of: Column | None = None) -> DataFrame:
    """Mean and sample standard deviation of daily units over the last `days` days.

    The window ends at the fact's latest date (or `as_of`) for every series; gap
    days count as 0 and outlier days are included.  A single-day series has
    standard deviation 0.
    """
    u = F.coalesce(F.col("units_sold"), F.lit(0.0))
    recent = trailing_window(fact, days, as_of)
    return recent.groupBy(*K).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(u).alias("avg_daily_demand"),
        F.coalesce(F.stddev_samp(u), F.lit(0.0)).alias("demand_std_dev"),
    )


def lead_times(series: DataFrame, orders: DataFrame, default: float = DEFAULT_LEAD_TIME_DAYS) -> DataFrame:
    """Planning lead time per series: own median, else the median over all orders, else `default`.

    `orders` are cleaned purchase orders; lines without a lead time are ignored.
    Negative results become 0.  `source` says which rule applied.
    """
    known = orders.where(F.col("lead_time_days").isNotNull())
    own = known.groupBy(*K).agg(F.median("lead_time_days").alias("_own"))
    overall = fetch_scalars(known, m=F.median("lead_time_days"))["m"]
    out = series.select(*K).join(own, K, "left")
    lt = F.coalesce(F.col("_own"), overall, F.lit(default))
    source = (
        F.when(F.col("_own").isNotNull(), F.lit("series"))
        .when(overall.isNotNull(), F.lit("global"))
        .otherwise(F.lit("default"))
    )
    return out.select(
        *K,
        F.greatest(lt, F.lit(0.0)).alias("lead_time_days"),
        source.alias("source"),
    )


def service_level_for(category: Column, levels: dict[str, float] | None = None,
                      default: float = DEFAULT_SERVICE_LEVEL) -> Column:
    """Service level of a normalized category key."""
    levels = SERVICE_LEVELS if levels is None else levels
    expr = None
    for key, level in levels.items():
        expr = (F.when(category == key, F.lit(level)) if expr is None
                else expr.when(category == key, F.lit(level)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def sku_service_levels(products: DataFrame, levels: dict[str, float] | None = None,
                       default: float = DEFAULT_SERVICE_LEVEL) -> DataFrame:
    """Service level of every catalog SKU, from its first catalog row (bounded by the catalog)."""
    first = first_product_per_sku(products)
    return first.select(
        "sku_id", service_level_for(F.col("category"), levels, default).alias("service_level_target")
    )


def service_levels(
    skus: DataFrame,
    products: DataFrame,
    levels: dict[str, float] | None = None,
    default: float = DEFAULT_SERVICE_LEVEL,
) -> DataFrame:
    """Service level and its standard normal z per SKU, from the SKU's first catalog row.

    `products` is the cleaned catalog; its `category` column is already a key.
    SKUs without a catalog row are `unknown`.
    """
    cats = first_product_per_sku(products).select("sku_id", "category")
    out = skus.select("sku_id").join(cats, "sku_id", "left")
    cat = F.coalesce(F.col("category"), F.lit("unknown"))
    level = service_level_for(cat, levels, default)
    return out.select(
        "sku_id",
        cat.alias("category"),
        level.alias("service_level_target"),
        normal_quantile(level).alias("z"),
    )


def safety_stock(z: Column, sigma: Column, lead_time: Column) -> Column:
    """z * sigma * sqrt(L)."""
    return z * sigma * F.sqrt(lead_time)


def reorder_point(mu: Column, lead_time: Column, ss: Column) -> Column:
    """Lead-time demand plus safety stock."""
    return mu * lead_time + ss


def cycle_order_qty(mu: Column, cycle_days: int = ORDER_CYCLE_DAYS) -> Column:
    """Gross order for one cycle: max(ceil(mu * days), 0), ignoring stock on hand."""
    return F.greatest(F.ceil(mu * F.lit(float(cycle_days))), F.lit(0)).cast("double")


REPLENISHMENT_COLUMNS = (
    "store_id", "sku_id", "avg_daily_demand", "demand_std_dev", "lead_time_days",
    "service_level_target", "reorder_point", "safety_stock", "recommended_order_qty",
)


def replenishment_inputs(
    fact: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    as_of: Column | None = None,
) -> DataFrame:
    """One row per series of the sales fact with its replenishment inputs.

    Safety stock and reorder point use unrounded demand statistics; rounding
    comes last (demand to 3 decimals, stock levels to 2).
    """
    stats = demand_stats(fact, as_of=as_of)
    lt = lead_times(stats, orders)
    j = stats.join(lt.drop("source"), K, "left").join(sku_service_levels(products), "sku_id", "left")
    level = F.coalesce(F.col("service_level_target"), F.lit(DEFAULT_SERVICE_LEVEL))
    mu, sigma, L = F.col("avg_daily_demand"), F.col("demand_std_dev"), F.col("lead_time_days")
    ss = safety_stock(normal_quantile(level), sigma, L)
    return j.select(
        "store_id",
        "sku_id",
        rnd(mu, 3).alias("avg_daily_demand"),
        rnd(sigma, 3).alias("demand_std_dev"),
        L.alias("lead_time_days"),
        level.alias("service_level_target"),
        rnd(reorder_point(mu, L, ss), 2).alias("reorder_point"),
        rnd(ss, 2).alias("safety_stock"),
        cycle_order_qty(mu).alias("recommended_order_qty"),
    )
