-- uses: sales_lines
SELECT store_id, sku_id, avg(coalesce(units_sold, 0.0)) AS d
FROM sales_lines
WHERE date BETWEEN (SELECT max(date) FROM sales_lines) - INTERVAL 27 DAY AND (SELECT max(date) FROM sales_lines)
GROUP BY store_id, sku_id
