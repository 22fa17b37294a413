-- uses: risk_segment, products_first
SELECT row_number() OVER (ORDER BY rate DESC, category) AS rank, category,
  round_even(rate * 1000, 0) / 1000 AS stockout_rate,
  round_even(lost * 1000, 0) / 1000 AS lost_sales_proxy_units,
  round_even(spread * 1000, 0) / 1000 AS demand_volatility
FROM (
  SELECT coalesce(p.category, 'unknown') AS category, avg(r.stockout_flag) AS rate,
    coalesce(sum(r.lost_sales_units), 0.0) AS lost, stddev_samp(r.avg_daily_demand) AS spread
  FROM risk_segment r LEFT JOIN products_first p ON p.sku_id = r.sku_id
  GROUP BY ALL ORDER BY rate DESC, category LIMIT 2
)
