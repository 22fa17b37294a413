"""shelfwise: store x SKU sales, stock and replenishment analytics on Spark.

The package turns raw retail feeds (store master, product catalog, trading
calendar, purchase orders, daily sales lines and daily stock readings) into
dense daily fact tables, replenishment inputs, forecasts, stock-risk segments
and a reorder policy with its projected impact.  Every operator is a function
from DataFrames to DataFrames built from Spark's own relational operators, so
Catalyst and AQE plan the work and it scales out with the cluster.

Layout:
    functions/  column expressions: parsing, text cleaning, rounding, normal quantile
    sources/    reading raw feeds, writing curated tables, feed checks
    operators/  the relational building blocks (cleaning, facts, replenishment,
                reports, forecasting, risk, policy)
    plans/      composed jobs and one function per named query
    streaming/  continuous ingest, order-master merge and incremental refresh
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
