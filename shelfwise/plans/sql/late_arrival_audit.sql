-- uses: sales_lines
SELECT CAST(datediff('day', date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS lag_days,
  count(*) AS lines, coalesce(sum(coalesce(units_sold, 0.0)), 0.0) AS units_sold, count(DISTINCT store_id) AS stores
FROM sales_lines GROUP BY 1
