-- uses: sales_lines
SELECT store_id, sku_id, date, sum(coalesce(units_sold, 0.0)) AS units_sold
FROM sales_lines GROUP BY store_id, sku_id, date
