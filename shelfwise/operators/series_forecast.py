"""A demand model that tells stores and SKUs apart: what each series sells, times what the day does to demand.

Every series has a level, its mean daily units in training, drawn towards what
its store and its SKU suggest where it has few days.  A Poisson regression with
a log link then learns how units follow from the level, the weekday, promotions
and holidays.  Levels come from grouped sums and the regression from Spark ML,
so training needs no rows on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import SERIES
from shelfwise.operators.forecast import with_zero_units

K = list(SERIES)
_DAY = [f"CAST(day_of_week = {day} AS DOUBLE) AS weekday_{day}" for day in range(1, 7)]
_DAY += ["CAST(promo_flag AS DOUBLE) AS promo", "CAST(holiday_flag AS DOUBLE) AS holiday"]


class SeriesForecast:
    """Levels (kind, store_id, sku_id, level) of series, stores, SKUs and all rows, and the fitted regression."""

    def __init__(self, levels: DataFrame, regression: PipelineModel):
        self.levels = levels
        self.regression = regression

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SeriesForecast:
        return cls(spark.read.parquet(f"{folder}/levels"), PipelineModel.load(f"{folder}/regression"))

    def predict(self, days: DataFrame) -> DataFrame:
        """Add forecast, the expected units, to rows with series, weekday and flags.

        A series that training didn't see gets the level that its store and its
        SKU suggest; an unknown store or SKU counts as an average one.
        """
        rows = self.regression.transform(_with_level(days, self.levels))
        return rows.select(*days.columns, F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast"))


def _with_level(days: DataFrame, levels: DataFrame) -> DataFrame:
    kind = F.col("kind")
    series = levels.where(kind == "series").select(*K, F.col("level").alias("_series"))
    stores = levels.where(kind == "store").select("store_id", F.col("level").alias("_store"))
    skus = levels.where(kind == "sku").select("sku_id", F.col("level").alias("_sku"))
    overall = float(levels.where(kind == "all").first()["level"])
    out = days.join(series, K, "left").join(stores, "store_id", "left").join(skus, "sku_id", "left")
    suggested = F.coalesce("_store", F.lit(overall)) * F.coalesce("_sku", F.lit(overall)) / overall
    return out.withColumn("level", F.coalesce("_series", suggested)).drop("_series", "_store", "_sku")


def series_levels(train: DataFrame, prior_days: float = 14.0, least: float = 1e-3) -> DataFrame:
    """Mean daily units (kind, store_id, sku_id, level) of series, stores, SKUs and all rows.

    A series' mean counts as if it had `prior_days` more days with the units
    that its store's and its SKU's means suggest.  No level is below `least`.
    """
    sums = train.groupBy(*K).agg(F.sum("units_sold").alias("units"), F.count("*").alias("days"))
    mean = F.greatest(F.sum("units") / F.sum("days"), F.lit(least))
    none = F.lit(None).cast("string")
    stores = sums.groupBy("store_id").agg(mean.alias("level")).select(F.lit("store").alias("kind"), "store_id", none.alias("sku_id"), "level")
    skus = sums.groupBy("sku_id").agg(mean.alias("level")).select(F.lit("sku").alias("kind"), none.alias("store_id"), "sku_id", "level")
    every = sums.agg(mean.alias("level")).select(F.lit("all").alias("kind"), none.alias("store_id"), none.alias("sku_id"), "level")
    groups = stores.unionAll(skus).unionAll(every)
    # without series levels, each series gets what its store and SKU suggest
    suggested = _with_level(sums, groups)
    level = F.greatest((F.col("units") + prior_days * F.col("level")) / (F.col("days") + prior_days), F.lit(least))
    return groups.unionAll(suggested.select(F.lit("series").alias("kind"), *K, level.alias("level")))


def train_series_forecast(train: DataFrame, folder: str) -> SeriesForecast:
    """Fit the model to rows of the sales fact and save it to a new folder; missing units count as 0.

    Days of a series that look alike to the regression are summed up first:
    their number and mean carry all it learns from them.
    """
    spark, train = train.sparkSession, with_zero_units(train)
    if train.isEmpty():
        raise ValueError("no sales to train on")
    series_levels(train).write.parquet(f"{folder}/levels")
    # returns are no demand
    units = F.avg(F.greatest("units_sold", F.lit(0.0))).alias("units_sold")
    alike = train.groupBy(*K, "day_of_week", "promo_flag", "holiday_flag").agg(units, F.count("*").cast("double").alias("days"))
    rows = _with_level(alike, spark.read.parquet(f"{folder}/levels")).persist()
    try:
        # what never differs in training can't be learned from
        differs = rows.selectExpr(*_DAY).agg(*[(F.min(c) < F.max(c)).alias(c) for c in (d.split()[-1] for d in _DAY)]).first().asDict()
        features = [c for c in differs if differs[c]] or ["promo"]
        stages = [
            SQLTransformer(statement=f"SELECT *, ln(level) AS log_level, {', '.join(_DAY)} FROM __THIS__"),
            VectorAssembler(inputCols=features, outputCol="features"),
            GeneralizedLinearRegression(
                family="poisson", link="log", labelCol="units_sold", weightCol="days", offsetCol="log_level", predictionCol="forecast", regParam=1e-6
            ),
        ]
        Pipeline(stages=stages).fit(rows).save(f"{folder}/regression")
    finally:
        rows.unpersist()
    return SeriesForecast.load(spark, folder)
