"""Column expressions: parsing, text keys, rounding and the normal quantile."""

from __future__ import annotations

import statistics

import numpy as np
from pyspark.sql import functions as F

from shelfwise.functions import (
    normal_quantile,
    normalize_category,
    parse_date,
    parse_number,
    parse_truncated_int,
    rnd,
    split_camel_case_category,
    standardize_id,
    strip_ws,
)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_date_accepts_iso_with_time_and_rejects_the_rest(spark):
    got = _one(spark, ["2026-01-05", " 2026-01-05 00:00:00", "2026-01-05T00:00:00", "2026-02-30",
                       "31/12/2026", "2026/01/05", "n/a", "", None, "2026-1-5", "2026-01-05x"], parse_date)
    assert [str(x) if x else None for x in got] == [
        "2026-01-05", "2026-01-05", "2026-01-05", None, None, None, None, None, None, None, None,
    ]


def test_parse_number_is_decimal_text_only(spark):
    got = _one(spark, ["3", " 3.0 ", "-2", ".5", "NaN", "inf", "1e3", "", None, "12abc", "7."], parse_number)
    assert got == [3.0, 3.0, -2.0, 0.5, None, None, None, None, None, None, 7.0]


def test_truncated_int_defaults_to_zero(spark):
    got = _one(spark, ["3", "2.9", "-1.7", "x", "", None], parse_truncated_int)
    assert got == [3, 2, -1, 0, 0, 0]


def test_strip_and_ids_handle_unicode_white_space(spark):
    # Padded IDs made up for the test, including a no-break and an ideographic space.
    got = _one(spark, [" st000001\t", " ST000002　", "ST000003", None], standardize_id)
    assert got == ["ST000001", "ST000002", "ST000003", None]
    assert _one(spark, ["  a b  "], strip_ws) == ["a b"]


def test_category_keys(spark):
    raw = [" Home Care ", "HomeCare", None, "Home\tCare", " home  care ", "PERSONALCARE", " Dairy "]
    assert _one(spark, raw, normalize_category) == [
        "home_care", "homecare", "unknown", "home_care", "home_care", "personalcare", "dairy",
    ]
    assert _one(spark, ["HomeCare", "Home Care", "home  care", "PersonalCare", None], split_camel_case_category) == [
        "home_care", "home_care", "home_care", "personal_care", "unknown",
    ]


def test_rnd_matches_numpy_half_even(spark):
    values = [0.545, 1.015, 0.0625, 2.5, -1.2345, 6.578, 123.4565]
    got3 = _one(spark, values, lambda c: rnd(c, 3), "double")
    got2 = _one(spark, values, lambda c: rnd(c, 2), "double")
    assert got3 == [float(np.round(v, 3)) for v in values]
    assert got2 == [float(np.round(v, 2)) for v in values]


def test_normal_quantile_matches_statistics(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02425, 0.075, 0.5, 0.94, 0.95, 0.96, 0.97, 0.999, 1 - 1e-9]
    got = _one(spark, ps, normal_quantile, "double")
    for p, z in zip(ps, got):
        assert abs(z - statistics.NormalDist().inv_cdf(p)) <= 1e-12 * max(1.0, abs(z)), p
    assert _one(spark, [0.0, 1.0, None], normal_quantile, "double") == [None, None, None]
