-- uses: build_fact_sales, clean_calendar, demand_regression_all_days
SELECT CAST(g.last + g.ahead AS DATE) AS date, g.store_id, g.sku_id,
  CASE WHEN w.date IS NOT NULL THEN coalesce(w.units_sold, 0.0) END AS forecast_naive,
  greatest(m.intercept + m.coef_day_of_week * coalesce(c.day_of_week, 0) + m.coef_promo * coalesce(c.promo_flag, 0)
    + m.coef_holiday * coalesce(c.holiday_flag, 0), 0.0) AS forecast_reg
FROM (
  SELECT store_id, sku_id, max(max(date)) OVER () AS last, unnest(range(1, 29))::INTEGER AS ahead FROM build_fact_sales GROUP BY store_id, sku_id
) g
CROSS JOIN demand_regression_all_days m
LEFT JOIN clean_calendar c ON c.date = g.last + g.ahead
LEFT JOIN build_fact_sales w ON w.store_id = g.store_id AND w.sku_id = g.sku_id AND w.date = g.last - 6 + (g.ahead - 1) % 7
