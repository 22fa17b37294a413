"""Hand-worked cases for the operators' edge semantics."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, facts, forecast, policy, replenishment, reports, risk
from shelfwise.plans import queries

D = dt.date


def test_lead_time_inferred_from_dates(spark):
    raw = spark.createDataFrame(
        [("PO1", "2026-03-01", "st1", "sku1", "6", None, "2026-03-05", 1)],
        "po_id string, order_date string, store_id string, sku_id string, order_qty string, "
        "lead_time_days string, expected_receipt_date string, _seq long",
    )
    row = cleaning.clean_purchase_orders(raw).first()
    assert row["lead_time_days"] == 4.0 and row["store_id"] == "ST1"


def test_purchase_orders_keep_first_line_per_order_and_fallback_key(spark):
    raw = spark.createDataFrame(
        [
            ("PO1", "2026-03-01", "S", "K", "6", "2", None, 5),
            ("po1 ", "2026-03-02", "S", "K", "12", "3", None, 9),   # later line of the same order
            (None, "2026-03-01", "S", "K", "6", "1", None, 3),
            (None, "2026-03-01", "s ", "K", "6.0", "4", None, 4),  # same fallback key once cleaned
            (None, "2026-03-02", "S", "K", "6", "1", None, 6),
        ],
        "po_id string, order_date string, store_id string, sku_id string, order_qty string, "
        "lead_time_days string, expected_receipt_date string, _seq long",
    )
    rows = sorted(cleaning.clean_purchase_orders(raw).collect(), key=lambda r: (str(r["po_id"]), str(r["order_date"])))
    assert [(r["po_id"], r["lead_time_days"]) for r in rows] == [(None, 1.0), (None, 1.0), ("PO1", 2.0)]


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "date string, store_id string, sku_id string, units_sold string, true_demand_units string, "
              "loaded_at timestamp",
    )


def test_duplicates_sum_and_recent_average_counts_rows(spark):
    ts = dt.datetime(2026, 1, 2)
    lines = cleaning.clean_sales_lines(_lines(spark, [("2026-01-01", "S", "K", "4", "4", ts)] * 2))
    assert facts.daily_sales(lines).first()["units_sold"] == 8.0
    assert facts.recent_avg_demand(lines).first()["avg_daily_demand_4w"] == 4.0


def test_grid_gives_every_series_every_day(spark):
    daily = spark.createDataFrame(
        [("A", "K", D(2026, 1, 1), 1.0), ("A", "K", D(2026, 1, 3), 3.0), ("B", "K", D(2026, 1, 2), 2.0)],
        "store_id string, sku_id string, date date, units_sold double",
    )
    grid = facts.complete_daily_grid(facts.by_series(daily), ["units_sold"]).collect()
    assert len(grid) == 6 and sum(r["units_sold"] is None for r in grid) == 3
    assert sum(r["units_sold"] or 0 for r in grid) == 6.0


def test_grid_rejects_reversed_bounds(spark):
    daily = spark.createDataFrame([("A", "K", D(2026, 1, 1), 1.0)], "store_id string, sku_id string, date date, units_sold double")
    with pytest.raises(ValueError):
        facts.complete_daily_grid(daily, ["units_sold"], "2026-01-05", "2026-01-01")


def test_outlier_fences(spark):
    df = spark.createDataFrame(
        [("A", "K", float(v) if v is not None else None) for v in [1, 2, 3, 4, 100, None]],
        "store_id string, sku_id string, units_sold double",
    )
    flags = {r["units_sold"]: r["outlier_flag"] for r in facts.flag_outliers_iqr(df, ["store_id", "sku_id"], "units_sold").collect()}
    assert flags == {1.0: False, 2.0: False, 3.0: False, 4.0: False, 100.0: True, None: False}


def test_forward_fill_and_stockouts(spark):
    readings = spark.createDataFrame(
        [("2026-01-01", "S", "K", None, 1), ("2026-01-02", "S", "K", "5", 2),
         ("2026-01-04", "S", "K", "0", 3), ("2026-01-05", "S", "K", None, 4)],
        "date string, store_id string, sku_id string, on_hand_close string, _seq long",
    )
    clean = cleaning.clean_inventory_readings(readings)
    lines = cleaning.clean_sales_lines(_lines(spark, [("2026-01-05", "S", "K", "0", "0", dt.datetime(2026, 1, 6))]))
    rows = facts.fact_inventory(clean, lines).orderBy("date").collect()
    assert [r["on_hand_units"] for r in rows] == [0.0, 5.0, 5.0, 0.0, 0.0]
    assert [r["stockout_flag"] for r in rows] == [1, 0, 0, 1, 1]
    assert all(r["days_of_cover"] == 0.0 for r in rows)


def test_last_reading_wins_even_when_null(spark):
    readings = spark.createDataFrame(
        [("2026-01-01", "S", "K", "7", 1), ("2026-01-01", "S", "K", None, 2)],
        "date string, store_id string, sku_id string, on_hand_close string, _seq long",
    )
    assert facts.daily_snapshot(cleaning.clean_inventory_readings(readings)).first()["on_hand_close"] is None


def test_lead_times_rules(spark):
    series = spark.createDataFrame([("A", "K"), ("B", "K"), ("C", "K")], "store_id string, sku_id string")
    orders = spark.createDataFrame(
        [("A", "K", 2.0), ("A", "K", 5.0), ("B", "K", 10.0)], "store_id string, sku_id string, lead_time_days double"
    )
    got = {r["store_id"]: (r["lead_time_days"], r["source"]) for r in replenishment.lead_times(series, orders).collect()}
    assert got == {"A": (3.5, "series"), "B": (10.0, "series"), "C": (5.0, "global")}
    none = orders.limit(0)
    got = {r["store_id"]: (r["lead_time_days"], r["source"]) for r in replenishment.lead_times(series, none).collect()}
    assert got == {"A": (3.0, "default"), "B": (3.0, "default"), "C": (3.0, "default")}


def test_safety_stock_reorder_point_and_cycle_quantity(spark):
    df = spark.createDataFrame([(10.0, 2.0, 4.0, 0.95)], "mu double, sd double, L double, level double")
    from shelfwise.functions import normal_quantile, rnd

    ss = replenishment.safety_stock(normal_quantile(F.col("level")), F.col("sd"), F.col("L"))
    row = df.select(
        rnd(ss, 2).alias("ss"),
        rnd(replenishment.reorder_point(F.col("mu"), F.col("L"), ss), 2).alias("rop"),
        replenishment.cycle_order_qty(F.col("mu")).alias("q"),
    ).first()
    assert (row["ss"], row["rop"], row["q"]) == (6.58, 46.58, 280.0)
    # 58 units over 56 days: ceil((58 / 56) * 28) is 30, not 29.
    mu = spark.createDataFrame([(float(u),) for u in [58.0] + [0.0] * 55], "u double").agg(F.avg("u").alias("mu"))
    assert mu.select(replenishment.cycle_order_qty(F.col("mu"))).first()[0] == 30.0


def test_seasonal_naive_inside_validation(spark):
    valid = spark.createDataFrame(
        [("S", "K", D(2026, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(28)],
        "store_id string, sku_id string, date date, units_sold double",
    )
    got = [r["forecast_naive"] for r in forecast.seasonal_naive(valid).orderBy("date").collect()]
    assert got == [None] * 7 + [float(v) for v in range(1, 22)]


def test_error_metrics(spark):
    df = spark.createDataFrame([(10.0, 8.0), (0.0, 1.0), (None, 5.0), (20.0, 25.0)], "a double, f double")
    a, f = F.col("a"), F.col("f")
    row = df.agg(forecast.wape(a, f).alias("w"), forecast.mape(a, f).alias("m"), forecast.bias(a, f).alias("b")).first()
    assert row["w"] == pytest.approx(8 / 30) and row["m"] == pytest.approx(0.225) and row["b"] == pytest.approx(4 / 30)


def test_regression_min_norm_with_constant_feature(spark):
    rng = np.random.default_rng(7)
    rows = []
    for _ in range(300):
        dow, promo = int(rng.integers(0, 7)), int(rng.integers(0, 2))
        rows.append((dow, promo, 0, float(3 + 0.5 * dow + 2 * promo + rng.normal())))
    df = spark.createDataFrame(rows, "day_of_week int, promo_flag int, holiday_flag int, units_sold double")
    got = forecast.fit_regression(df).first()
    x = np.array([[1, r[0], r[1]] for r in rows], float)
    y = np.array([r[3] for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    assert got["coef_holiday"] == 0.0 and got["n_train"] == 300
    assert got["intercept"] == pytest.approx(beta[0], abs=1e-9)
    assert got["coef_day_of_week"] == pytest.approx(beta[1], abs=1e-9)
    assert got["coef_promo"] == pytest.approx(beta[2], abs=1e-9)


def test_regression_single_row_group(spark):
    df = spark.createDataFrame([("c", 3, 1, 0, 7.0)], "category string, day_of_week int, promo_flag int, holiday_flag int, units_sold double")
    got = forecast.fit_regression(df, ["category"]).first()
    assert (got["intercept"], got["coef_day_of_week"], got["coef_promo"], got["coef_holiday"]) == (7.0, 0.0, 0.0, 0.0)


def test_histogram_and_density_match_brute_force(spark):
    errs = [-3.0, -1.0, -1.0, 0.0, 0.5, 2.0, 2.0, 2.0, 7.0]
    df = spark.createDataFrame([(e,) for e in errs], "error double")
    hist = forecast.error_histogram(df).orderBy("bin").collect()
    lo, hi = min(errs), max(errs)
    w = (hi - lo) / 40
    expected = [sum(1 for e in errs if lo + (i - 1) * w <= e < lo + i * w or (i == 40 and e == hi)) for i in range(1, 41)]
    assert [r["count"] for r in hist] == expected and len(hist) == 40
    dens = forecast.error_density(df).orderBy("k").collect()
    e = np.array(errs)
    h = e.std(ddof=1) * len(e) ** -0.2
    xs = lo + np.arange(200) * (hi - lo) / 199
    ref = np.exp(-0.5 * ((xs[:, None] - e[None, :]) / h) ** 2).sum(axis=1) / (len(e) * h * np.sqrt(2 * np.pi))
    assert np.allclose([r["density"] for r in dens], ref, rtol=1e-9)


def test_constant_errors(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "error double")
    hist = forecast.error_histogram(df).orderBy("bin").collect()
    assert hist[0]["count"] == 2 and all(r["lower"] == 2.0 and r["upper"] == 2.0 for r in hist)
    assert forecast.error_density(df).count() == 0


def _positions(spark, on_hand, mu, L):
    inv = spark.createDataFrame(
        [(D(2026, 1, i + 1), "S", "K", float(v), int(v == 0), 0.0) for i, v in enumerate(on_hand)],
        "date date, store_id string, sku_id string, on_hand_units double, stockout_flag int, days_of_cover double",
    )
    inputs = spark.createDataFrame([("S", "K", mu, L)], "store_id string, sku_id string, avg_daily_demand double, lead_time_days double")
    return risk.risk_segment(inv, inputs).orderBy("date").collect()


def test_risk_segments(spark):
    rows = _positions(spark, [7, 8, 90, 91], 2.0, 4.0)
    assert [r["risk_segment"] for r in rows] == ["Stockout Risk", "Healthy", "Healthy", "Overstock Risk"]
    zero = _positions(spark, [10], 0.0, 4.0)[0]
    assert zero["doh"] is None and zero["risk_segment"] == "Healthy"


def test_order_constraints(spark):
    pol = spark.createDataFrame(
        [("S", "A", 5.0, 10.0), ("S", "B", 5.0, 1.0), ("S", "C", 0.0, 1.0), ("S", "D", 2.5, 1.0), ("S", "E", None, 1.0)],
        "store_id string, sku_id string, raw_order_qty double, avg_daily_demand double",
    )
    products = spark.createDataFrame(
        [("A", 12.0, None, 1), ("B", 12.0, 8.0, 2), ("C", 12.0, None, 3), ("E", 12.0, 5.0, 4)],
        "sku_id string, moq_units double, shelf_life_days double, _seq long",
    )
    got = {r["sku_id"]: r["recommended_order_qty"] for r in policy.constrain_order(pol, products).collect()}
    assert got == {"A": 12.0, "B": 8.0, "C": 0.0, "D": 2.0, "E": None}


def test_unit_cost_default_and_margin_ratio(spark):
    fact = spark.createDataFrame(
        [("K", 10.0, 1000.0, 300.0)] * 3, "sku_id string, units_sold double, revenue double, margin_proxy double"
    )
    default = policy.sku_unit_price_cost(fact).first()
    ratio = policy.sku_unit_price_cost(fact, margin_ratio=True).first()
    assert (default["unit_price"], default["unit_cost"]) == (100.0, -29900.0)
    assert ratio["unit_cost"] == pytest.approx(70.0)


def test_policy_impact(spark):
    pol = spark.createDataFrame(
        [("S", "K", 10.0, 4.0, 46.58, 20.0, 0.0, 100.0, 70.0)],
        "store_id string, sku_id string, avg_daily_demand double, lead_time_days double, reorder_point double, "
        "on_hand_units double, recommended_order_qty double, unit_price double, unit_cost double",
    )
    r = policy.policy_impact(pol).first()
    assert (r["stockout_days_avoided"], r["lost_units_avoided_base"], r["lost_units_avoided_best"]) == (30, 40.0, 48.0)
    assert r["lost_units_avoided_worst"] == pytest.approx(32.0)
    assert (r["lost_sales_value_base"], r["lost_sales_value_best"]) == (4000.0, 4800.0)
    assert r["lost_sales_value_worst"] == pytest.approx(3200.0)


def test_box_stats_small(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]] + [(None,)], "units_sold double")
    r = reports.box_stats(df).first()
    assert (r["n"], r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (
        5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)
    empty = reports.box_stats(df.where(F.lit(False))).first()
    assert empty["n"] == 0 and empty["q1"] is None and empty["outliers"] is None


def test_scores_per_store(spark):
    rows = [("A", 10.0, None, 8.0), ("A", 0.0, 1.0, 1.0), ("B", 4.0, 4.0, 5.0)]
    df = spark.createDataFrame(rows, "store_id string, units_sold double, forecast_naive double, forecast_reg double")
    got = {(r["store_id"], r["model"]): (r["wape"], r["mape"], r["bias"]) for r in forecast.store_scorecard(df).collect()}
    assert got == {
        ("A", "seasonal_naive"): (1.1, 1.0, -0.9), ("A", "regression"): (0.3, 0.2, -0.1),
        ("B", "seasonal_naive"): (0.0, 0.0, 0.0), ("B", "regression"): (0.25, 0.25, 0.25),
    }


def test_grid_clips_rows_outside_its_bounds(spark):
    days = [("A", 1, 1.0), ("A", 4, 4.0), ("A", 9, 9.0), ("B", 1, 1.0), ("C", 9, 9.0)]
    daily = spark.createDataFrame(
        [(s, "K", D(2026, 1, d), v) for s, d, v in days], "store_id string, sku_id string, date date, units_sold double")
    grid = facts.complete_daily_grid(facts.by_series(daily), ["units_sold"], "2026-01-03", "2026-01-05").collect()
    got = {(r["store_id"], r["date"].day): r["units_sold"] for r in grid}
    assert len(grid) == 9 and got == {(s, d): 4.0 if (s, d) == ("A", 4) else None for s in "ABC" for d in (3, 4, 5)}


def test_sales_fact_scans_the_lines_once(spark, sf_small):
    plan = queries.build_fact_sales(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("units_sold#") > 0 and plan.count("true_demand_units") == plan.count("loaded_at") == 1
