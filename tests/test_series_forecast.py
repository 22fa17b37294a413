"""The forecast per store and SKU: known demand is recovered, new series get a sensible level, the saved model is the same."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import forecast
from shelfwise.operators.series_forecast import SeriesForecast, train_series_forecast
from shelfwise.plans import queries

FACT = "date date, store_id string, sku_id string, units_sold double, day_of_week int, promo_flag int, holiday_flag int"


def _rows(stores, skus, start, days):
    """Made-up units: store factor x SKU factor, doubled on promotions, halved on Sundays."""
    for s in stores:
        for k in skus:
            for d in range(start, start + days):
                promo = int(d % 5 == 0)
                units = (s + 1) * (k + 1) * (2 if promo else 1) * (0.5 if d % 7 == 6 else 1)
                yield datetime.date(2026, 1, 5) + datetime.timedelta(d), f"ST{s}", f"SKU{k}", float(units), d % 7, promo, 0


def test_known_demand_is_recovered(spark, scratch):
    rows = [r for r in _rows(range(4), range(3), 0, 140) if r[1:3] != ("ST3", "SKU2")]
    model = train_series_forecast(spark.createDataFrame(rows, FACT), f"{scratch}/model")
    ahead = spark.createDataFrame(list(_rows(range(4), range(3), 140, 35)), FACT)
    got = model.predict(ahead).toPandas()
    assert len(got) == 4 * 3 * 35 and np.allclose(got["forecast"], got["units_sold"], rtol=0.35)
    seen = got[(got["store_id"] != "ST3") | (got["sku_id"] != "SKU2")]
    assert np.allclose(seen["forecast"], seen["units_sold"], rtol=0.05)
    again = SeriesForecast.load(spark, f"{scratch}/model").predict(ahead).toPandas()
    key = ["store_id", "sku_id", "date"]
    assert got.sort_values(key)["forecast"].tolist() == again.sort_values(key)["forecast"].tolist()
    new = ahead.withColumn("store_id", F.lit("ST9")).limit(5)
    assert model.predict(new).where("forecast > 0").count() == 5


def test_without_sales(spark, scratch):
    with pytest.raises(ValueError, match="no sales"):
        train_series_forecast(spark.createDataFrame([], FACT), f"{scratch}/model")
    silent = spark.createDataFrame([r[:3] + (None,) + r[4:] for r in _rows([1], [1], 0, 14)], FACT)
    assert train_series_forecast(silent, f"{scratch}/silent").predict(silent).where("forecast between 0 and 0.1").count() == 14


def test_holdout_accuracy(spark, sf_odd):
    """Better than a week-old copy of the series and far better than the pooled regression, without a lasting error."""
    errors = [forecast.wape(F.col("units_sold"), F.col("forecast")).alias("wape"), forecast.bias(F.col("units_sold"), F.col("forecast")).alias("bias")]
    got = queries.train_series_forecast(spark, sf_odd).agg(*errors).first()
    naive = queries.seasonal_naive_use_history(spark, sf_odd).withColumnRenamed("forecast_naive", "forecast").agg(*errors).first()
    pooled = queries.forecast_backtest(spark, sf_odd).withColumnRenamed("forecast_reg", "forecast").agg(*errors).first()
    assert got["wape"] < naive["wape"] and got["wape"] <= 0.6 * pooled["wape"] and abs(got["bias"]) < 0.2
