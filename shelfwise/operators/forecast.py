"""Demand forecasting and backtesting on the daily sales fact.

Two forecasts are compared on a holdout of the most recent days:

* seasonal naive - the same series' units one week earlier;
* a calendar regression - least squares of daily units on weekday number,
  promotion flag and holiday flag, pooled over all series (or fit per group).

The regression is fit without moving rows to the driver: one grouped
aggregate computes means and covariances on the cluster, and a Pandas
function solves each group's 3 x 3 normal equations next to the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.numeric import rnd
from shelfwise.operators import SERIES
from shelfwise.operators.common import attach_row, fetch_scalars

K = list(SERIES)
HOLDOUT_DAYS = 28
SEASON_DAYS = 7
FEATURES = ("day_of_week", "promo_flag", "holiday_flag")
COEFFICIENTS = ("intercept", "coef_day_of_week", "coef_promo", "coef_holiday")


def with_zero_units(fact: DataFrame) -> DataFrame:
    """Gap days (NULL units) count as 0 units for modelling."""
    return fact.withColumn("units_sold", F.coalesce(F.col("units_sold"), F.lit(0.0)))


def latest_date(df: DataFrame, max_date: Column | None = None) -> Column:
    """The table-wide latest date: `max_date` when the caller knows it, else fetched once.

    Pass the bound the fact was built with (for example the latest sales-line
    date): fetching it from the fact itself costs a pass over the fact.
    """
    return max_date if max_date is not None else fetch_scalars(df, m=F.max("date"))["m"]


def holdout_cutoff(fact: DataFrame, holdout_days: int = HOLDOUT_DAYS, max_date: Column | None = None) -> Column:
    """Latest training date: the fact's latest date minus `holdout_days` (a scalar)."""
    return F.date_sub(latest_date(fact, max_date), holdout_days)


def holdout_split(
    fact: DataFrame, holdout_days: int = HOLDOUT_DAYS, max_date: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """(train, valid): dates up to the cutoff, and after it; units NULL -> 0."""
    f = with_zero_units(fact)
    cutoff = holdout_cutoff(fact, holdout_days, max_date)
    return f.where(F.col("date") <= cutoff), f.where(F.col("date") > cutoff)


def seasonal_naive(df: DataFrame, lag_days: int = SEASON_DAYS, out: str = "forecast_naive") -> DataFrame:
    """Units of the same series exactly `lag_days` calendar days earlier within `df`, else NULL.

    A range frame on the day number looks up the date itself, so it stays right
    even where a series has missing days.
    """
    w = (
        Window.partitionBy(*K)
        .orderBy(F.unix_date(F.col("date")))
        .rangeBetween(-lag_days, -lag_days)
    )
    return df.withColumn(out, F.first(F.col("units_sold")).over(w))


# ---------------------------------------------------------------- regression

def regression_moments(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count, means and population covariances of the features and units, per group."""
    xs = [F.col(c).cast("double") for c in FEATURES]
    y = F.col("units_sold").cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my")]
    aggs += [F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]
    for i in range(3):
        for j in range(i, 3):
            aggs.append(F.covar_pop(xs[i], xs[j]).alias(f"c{i}{j}"))
        aggs.append(F.covar_pop(xs[i], y).alias(f"c{i}y"))
    grouped = df.groupBy(*group_cols) if group_cols else df.groupBy()
    return grouped.agg(*aggs)


_MOMENT_COLUMNS = ("n", "my", "m0", "m1", "m2", "c00", "c01", "c02", "c11", "c12", "c22",
                   "c0y", "c1y", "c2y")


def _moment_solver(key_cols: Sequence[str]):
    """Build the per-batch solver; self-contained so executors need only NumPy and pandas."""
    keys = list(key_cols)
    names = list(COEFFICIENTS)

    def solve_batches(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            if not len(pdf):
                continue
            rows = []
            for r in pdf.to_dict("records"):
                c = np.array(
                    [[r["c00"], r["c01"], r["c02"]],
                     [r["c01"], r["c11"], r["c12"]],
                     [r["c02"], r["c12"], r["c22"]]],
                    dtype=float,
                )
                cy = np.array([r["c0y"], r["c1y"], r["c2y"]], dtype=float)
                # The pseudo-inverse drops directions without variance (a constant
                # feature, or two identical ones): the smallest-norm slopes.
                beta = np.linalg.pinv(np.nan_to_num(c), rcond=1e-12) @ np.nan_to_num(cy)
                means = np.array([r["m0"], r["m1"], r["m2"]], dtype=float)
                intercept = float(r["my"] - means @ beta)
                rows.append([*(r[k] for k in keys), intercept, *map(float, beta), int(r["n"])])
            yield pd.DataFrame(rows, columns=[*keys, *names, "n_train"])

    return solve_batches


def fit_regression(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Least-squares calendar demand model per group (pooled when `group_cols` is empty).

    Returns the group columns, intercept, three coefficients and `n_train`.
    Among several minimizers the slopes with the smallest Euclidean norm are
    taken, so a feature constant within a group gets 0.  Only one row of
    moments per group reaches Python.
    """
    moments = regression_moments(df, group_cols).where(F.col("n") > 0)
    key_fields = [f for f in moments.schema.fields if f.name in group_cols]
    schema = T.StructType(
        key_fields
        + [T.StructField(c, T.DoubleType()) for c in COEFFICIENTS]
        + [T.StructField("n_train", T.LongType())]
    )
    return moments.mapInPandas(_moment_solver(group_cols), schema)


def pooled_coefficients(model: DataFrame) -> dict[str, Column]:
    """The pooled model's four coefficients as literals.

    The model is one row of four numbers, fetched with one small job; as
    literals they keep every later plan free of nested subqueries and joins.
    With no training rows all coefficients are 0.
    """
    row = model.select(*COEFFICIENTS).first()
    return {c: F.lit(float(row[c]) if row is not None and row[c] is not None else 0.0) for c in COEFFICIENTS}


def regression_forecast(coefs: dict[str, Column] | DataFrame) -> Column:
    """max(b0 + b1*weekday + b2*promo + b3*holiday, 0) with the given coefficients.

    `coefs` maps coefficient names to columns (literals, or columns of a joined
    per-group model); a one-row model DataFrame is turned into literals.
    """
    if isinstance(coefs, DataFrame):
        coefs = pooled_coefficients(coefs)
    pred = (
        coefs["intercept"]
        + coefs["coef_day_of_week"] * F.col("day_of_week")
        + coefs["coef_promo"] * F.col("promo_flag")
        + coefs["coef_holiday"] * F.col("holiday_flag")
    )
    return F.greatest(pred, F.lit(0.0))


BACKTEST_COLUMNS = ("date", "store_id", "sku_id", "units_sold", "forecast_naive", "forecast_reg")


def forecast_backtest(
    fact: DataFrame,
    holdout_days: int = HOLDOUT_DAYS,
    use_history: bool = False,
    max_date: Column | None = None,
) -> DataFrame:
    """Validation rows with both forecasts.

    The naive forecast looks only inside the validation window unless
    `use_history`, in which case it may reach back into training days.
    """
    train, valid = holdout_split(fact, holdout_days, max_date)
    if use_history:
        cutoff = holdout_cutoff(fact, holdout_days, max_date)
        valid = seasonal_naive(with_zero_units(fact)).where(F.col("date") > cutoff)
    else:
        valid = seasonal_naive(valid)
    model = fit_regression(train)
    return valid.withColumn("forecast_reg", regression_forecast(model)).select(*BACKTEST_COLUMNS)


# ---------------------------------------------------------------- scoring

def wape(a: Column, f: Column) -> Column:
    """sum(|a - f|) / max(sum(a), 1); 0 on no rows."""
    return F.coalesce(F.sum(F.abs(a - f)), F.lit(0.0)) / F.greatest(F.sum(a), F.lit(1.0))


def bias(a: Column, f: Column) -> Column:
    """sum(f - a) / max(sum(a), 1); positive means over-forecast."""
    return F.coalesce(F.sum(f - a), F.lit(0.0)) / F.greatest(F.sum(a), F.lit(1.0))


def mape(a: Column, f: Column) -> Column:
    """Mean of |a - f| / a over rows with a != 0, as a fraction; NULL when there are none."""
    return F.avg(F.when(a != 0, F.abs(a - f) / a))


def forecast_scorecard(backtest: DataFrame) -> DataFrame:
    """WAPE and bias of both forecasts over all validation rows, 3 decimals.

    A missing naive forecast counts as 0.
    """
    a = F.col("units_sold")
    naive = F.coalesce(F.col("forecast_naive"), F.lit(0.0))
    reg = F.col("forecast_reg")
    agg = backtest.agg(
        wape(a, naive).alias("wn"), bias(a, naive).alias("bn"),
        wape(a, reg).alias("wr"), bias(a, reg).alias("br"),
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("seasonal_naive").alias("model"), rnd(F.col("wn"), 3).alias("wape"),
                         rnd(F.col("bn"), 3).alias("bias")),
                F.struct(F.lit("regression").alias("model"), rnd(F.col("wr"), 3).alias("wape"),
                         rnd(F.col("br"), 3).alias("bias")),
            )
        ).alias("r")
    ).select("r.*")


def store_scorecard(backtest: DataFrame) -> DataFrame:
    """WAPE, MAPE and bias of both forecasts per store, 3 decimals; a missing naive forecast counts as 0."""
    a = F.col("units_sold")
    models = {"seasonal_naive": F.coalesce(F.col("forecast_naive"), F.lit(0.0)), "regression": F.col("forecast_reg")}
    scores = backtest.groupBy("store_id").agg(*[
        F.struct(F.lit(m).alias("model"), rnd(wape(a, f), 3).alias("wape"), rnd(mape(a, f), 3).alias("mape"),
                 rnd(bias(a, f), 3).alias("bias")).alias(m)
        for m, f in models.items()
    ])
    return scores.select("store_id", F.explode(F.array(*models)).alias("s")).select("store_id", "s.*")


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of a small result 1..n in `order`.

    Only for bounded results (a handful of categories, a top-k): the window has
    no partition key, so it runs in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def category_scorecard(backtest: DataFrame, category: Column | None = None) -> DataFrame:
    """Regression WAPE, MAPE and bias per category, ranked by ascending WAPE.

    `category` defaults to the SKU ID's first three characters.
    """
    cat = F.substring(F.col("sku_id"), 1, 3) if category is None else category
    a, f = F.col("units_sold"), F.col("forecast_reg")
    per = backtest.withColumn("category", cat).groupBy("category").agg(
        rnd(wape(a, f), 3).alias("wape"), rnd(mape(a, f), 3).alias("mape"), rnd(bias(a, f), 3).alias("bias")
    )
    ranked = rank_rows(per, [F.col("wape").asc(), F.col("category").asc()])
    return ranked.select("rank", "category", "wape", "mape", "bias")


def actual_vs_forecast(backtest: DataFrame) -> DataFrame:
    """Chain-wide daily totals of actual units and both forecasts; all-NULL days sum to 0."""
    return backtest.groupBy("date").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(n) for c, n in
          (("units_sold", "actual"), ("forecast_naive", "forecast_naive"), ("forecast_reg", "forecast_reg"))]
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """One regression error (forecast - actual) per validation row."""
    return backtest.select((F.col("forecast_reg") - F.col("units_sold")).alias("error"))


def error_counts(errors: DataFrame) -> DataFrame:
    """Distinct error values with their multiplicity (`m`); NULL errors dropped."""
    return errors.where(F.col("error").isNotNull()).groupBy("error").agg(F.count(F.lit(1)).alias("m"))


def error_histogram(errors: DataFrame, bins: int = 40) -> DataFrame:
    """Counts of errors in `bins` equal-width bins from the smallest to the largest error.

    Bin i covers [lo + (i-1)w, lo + iw); the last bin also holds the maximum.
    Empty bins are kept.  When every error is equal, bin 1 holds them all.
    Errors are grouped by value first; the range is a one-row aggregate of
    those groups attached to each of them.
    """
    counts = error_counts(errors)
    rng = counts.agg(F.min("error").alias("lo"), F.max("error").alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    w = (hi - lo) / F.lit(float(bins))
    e = F.col("error")
    raw = F.floor((e - lo) / w).cast("int") + 1
    guess = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    lower_of = lambda b: lo + (b - 1).cast("double") * w
    upper_of = lambda b: lo + b.cast("double") * w
    # Division can land one bin off the bounds as written; settle on the bounds.
    fixed = (
        F.when((guess > 1) & (e < lower_of(guess)), guess - 1)
        .when((guess < bins) & (e >= upper_of(guess)), guess + 1)
        .otherwise(guess)
    )
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(fixed)
    per_bin = attach_row(counts, rng).groupBy(bin_of.alias("bin")).agg(F.sum("m").alias("count"))
    edges = rng.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi")
    edges = edges.select("bin", lower_of(F.col("bin")).alias("lower"), upper_of(F.col("bin")).alias("upper"))
    return edges.join(per_bin, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), "lower", "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def error_density(errors: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the errors on `points` evenly spaced points.

    Bandwidth h = s * n^(-1/5) (s the sample standard deviation).  Identical
    errors are grouped first, so the kernel sum runs over distinct values with
    their multiplicities; each contributes to every grid point through a
    generated grid index.  No rows when h is 0 or n < 2.
    """
    counts = error_counts(errors)
    # Moments from the grouped values: n, mean and sample deviation.
    stats = counts.agg(
        F.sum("m").alias("n"),
        F.min("error").alias("lo"),
        F.max("error").alias("hi"),
        (F.sum(F.col("m") * F.col("error")) / F.sum("m")).alias("mean"),
    )
    with_mean = attach_row(counts, stats)
    spread = with_mean.agg(
        F.first("n").alias("n"), F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.sum(F.col("m") * (F.col("error") - F.col("mean")) * (F.col("error") - F.col("mean"))).alias("ss"),
    )
    n = F.col("n").cast("double")
    h = F.sqrt(F.col("ss") / (n - 1)) * F.pow(n, F.lit(-0.2))
    params = spread.select("n", "lo", "hi", h.alias("h")).where((F.col("n") >= 2) & (F.col("h") > 0))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid = attach_row(counts, params).select(
        "error", "m", "n", "h", "lo", step.alias("step"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"),
    ).withColumn("x", F.col("lo") + F.col("k").cast("double") * F.col("step"))
    z = (F.col("x") - F.col("error")) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / F.lit(float(np.sqrt(2 * np.pi)))
    dens = grid.groupBy("k", "x").agg(
        F.sum(F.col("m") * kernel).alias("_s"), F.first("n").alias("n"), F.first("h").alias("h")
    )
    return dens.select(
        F.col("k").cast("int").alias("k"), "x",
        (F.col("_s") / (F.col("n").cast("double") * F.col("h"))).alias("density"),
    )


# ---------------------------------------------------------------- forward

FORWARD_COLUMNS = ("date", "store_id", "sku_id", "forecast_naive", "forecast_reg")


def forward_forecast(
    fact: DataFrame, calendar: DataFrame, horizon: int = HOLDOUT_DAYS, max_date: Column | None = None
) -> DataFrame:
    """Forecasts for the `horizon` days after the fact's last day, per series.

    The naive forecast repeats the series' latest observed day with the same
    weekday; the regression is refit on every fact row and fed the future
    days' calendar flags (0 for days missing from the calendar).
    """
    f = with_zero_units(fact)
    m = latest_date(fact, max_date)
    # The last units of each weekday, in one row per series.
    last = [F.max(F.when(F.col("date") == F.date_sub(m, back), F.col("units_sold"))) for back in reversed(range(SEASON_DAYS))]
    series = f.groupBy(*K).agg(F.array(*last).alias("_last"))
    ahead = series.select(*K, "_last", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_day"))
    future = ahead.select(
        *K, F.date_add(m, F.col("_day") + 1).alias("date"), F.col("_last")[F.col("_day") % SEASON_DAYS].alias("forecast_naive")
    )
    cal = calendar.where(F.col("date").isNotNull()).select("date", *FEATURES)
    with_cal = future.join(cal, "date", "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)) for c in FEATURES}
    )
    model = fit_regression(f)
    return with_cal.withColumn("forecast_reg", regression_forecast(model)).select(*FORWARD_COLUMNS)
