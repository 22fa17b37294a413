-- uses: sales_lines
SELECT date, store_id, sku_id, sum(coalesce(units_sold, 0.0)) AS units_sold, count(*) AS lines_received
FROM sales_lines GROUP BY date, store_id, sku_id
