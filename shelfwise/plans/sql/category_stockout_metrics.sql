-- uses: risk_segment, top_stockout_categories
SELECT category,
  round_even(avg(stockout_flag) * 1000, 0) / 1000 AS stockout_rate,
  round_even(coalesce(sum(lost_sales_units), 0.0) * 1000, 0) / 1000 AS lost_sales_proxy_units,
  round_even(stddev_samp(avg_daily_demand) * 1000, 0) / 1000 AS demand_volatility
FROM risk_segment WHERE category IN (SELECT category FROM top_stockout_categories) GROUP BY category
