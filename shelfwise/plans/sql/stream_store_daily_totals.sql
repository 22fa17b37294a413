-- uses: sales_lines
SELECT store_id, date, sum(coalesce(units_sold, 0.0)) AS units_sold, count(*) AS lines
FROM sales_lines GROUP BY store_id, date
