-- uses: sales_daily_units, clean_calendar, products_first
SELECT g.date, g.store_id, g.sku_id, d.units_sold,
  round_even(d.units_sold * coalesce(p.price, 0.0) * 1000, 0) / 1000 AS revenue,
  round_even(d.units_sold * (coalesce(p.price, 0.0) - coalesce(p.cost, 0.0)) * 1000, 0) / 1000 AS margin_proxy,
  coalesce(c.promo_flag, 0) AS promo_flag,
  coalesce(c.holiday_flag, 0) AS holiday_flag,
  coalesce(c.day_of_week, 0) AS day_of_week,
  coalesce(d.units_sold < q.q1 - 1.5 * (q.q3 - q.q1) OR d.units_sold > q.q3 + 1.5 * (q.q3 - q.q1), false) AS outlier_flag
FROM (
  SELECT s.store_id, s.sku_id, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT DISTINCT store_id, sku_id FROM sales_daily_units) s,
       (SELECT min(date) AS lo, max(date) AS hi FROM sales_daily_units) b
) g
LEFT JOIN sales_daily_units d ON d.store_id = g.store_id AND d.sku_id = g.sku_id AND d.date = g.date
LEFT JOIN clean_calendar c ON c.date = g.date
LEFT JOIN products_first p ON p.sku_id = g.sku_id
LEFT JOIN (
  SELECT store_id, sku_id, quantile_cont(units_sold, 0.25) AS q1, quantile_cont(units_sold, 0.75) AS q3
  FROM sales_daily_units GROUP BY store_id, sku_id
) q ON q.store_id = g.store_id AND q.sku_id = g.sku_id
