"""Relational building blocks: each is a function from DataFrames to a DataFrame.

`SERIES` = ("store_id", "sku_id") is the key of one store x SKU time series.
"""

SERIES = ("store_id", "sku_id")
