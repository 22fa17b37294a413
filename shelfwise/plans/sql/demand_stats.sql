-- uses: build_fact_sales
SELECT store_id, sku_id, count(*) AS days,
  avg(coalesce(units_sold, 0.0)) AS avg_daily_demand,
  coalesce(stddev_samp(coalesce(units_sold, 0.0)), 0.0) AS demand_std_dev
FROM build_fact_sales
WHERE date BETWEEN (SELECT max(date) FROM build_fact_sales) - INTERVAL 55 DAY AND (SELECT max(date) FROM build_fact_sales)
GROUP BY store_id, sku_id
