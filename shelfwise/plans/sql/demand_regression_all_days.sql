-- uses: build_fact_sales
SELECT my - b0 * m0 - b1 * m1 - b2 * m2 AS intercept, b0 AS coef_day_of_week, b1 AS coef_promo, b2 AS coef_holiday, n AS n_train
FROM (
  SELECT *,
    (c0y * (c11 * c22 - c12 * c12) - c01 * (c1y * c22 - c12 * c2y) + c02 * (c1y * c12 - c11 * c2y)) / det AS b0,
    (c00 * (c1y * c22 - c12 * c2y) - c0y * (c01 * c22 - c12 * c02) + c02 * (c01 * c2y - c1y * c02)) / det AS b1,
    (c00 * (c11 * c2y - c1y * c12) - c01 * (c01 * c2y - c1y * c02) + c0y * (c01 * c12 - c11 * c02)) / det AS b2
  FROM (
    SELECT *, c00 * (c11 * c22 - c12 * c12) - c01 * (c01 * c22 - c12 * c02) + c02 * (c01 * c12 - c11 * c02) AS det
    FROM (
      SELECT count(*) AS n, avg(y) AS my, avg(d) AS m0, avg(p) AS m1, avg(h) AS m2,
        var_pop(d) AS c00, covar_pop(d, p) AS c01, covar_pop(d, h) AS c02, var_pop(p) AS c11, covar_pop(p, h) AS c12, var_pop(h) AS c22,
        covar_pop(d, y) AS c0y, covar_pop(p, y) AS c1y, covar_pop(h, y) AS c2y
      FROM (
        SELECT coalesce(units_sold, 0.0) AS y, day_of_week AS d, promo_flag AS p, holiday_flag AS h
        FROM build_fact_sales
      )
    )
  )
)
