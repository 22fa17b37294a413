-- uses: build_fact_sales, fit_demand_regression
SELECT v.date, v.store_id, v.sku_id, coalesce(v.units_sold, 0.0) AS units_sold,
  CASE WHEN w.date IS NOT NULL THEN coalesce(w.units_sold, 0.0) END AS forecast_naive,
  greatest(m.intercept + m.coef_day_of_week * v.day_of_week + m.coef_promo * v.promo_flag + m.coef_holiday * v.holiday_flag, 0.0) AS forecast_reg
FROM build_fact_sales v
CROSS JOIN fit_demand_regression m
CROSS JOIN (SELECT max(date) - 28 AS cutoff FROM build_fact_sales) c
LEFT JOIN build_fact_sales w ON w.store_id = v.store_id AND w.sku_id = v.sku_id AND w.date = v.date - 7 AND w.date > c.cutoff
WHERE v.date > c.cutoff
