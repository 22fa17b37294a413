-- uses: build_fact_sales, build_fact_inventory, clean_stores, fill_rate
SELECT k.store_id, st.region, s.units_sold, s.revenue, i.stockout_days, i.stockout_rate, f.fill_rate
FROM (SELECT store_id FROM build_fact_sales UNION SELECT store_id FROM build_fact_inventory) k
LEFT JOIN (SELECT store_id, sum(units_sold) AS units_sold, CAST(sum(CAST(revenue AS DECIMAL(28,3))) AS DOUBLE) AS revenue
           FROM build_fact_sales GROUP BY store_id) s ON s.store_id = k.store_id
LEFT JOIN (SELECT store_id, CAST(sum(stockout_flag) AS BIGINT) AS stockout_days, avg(stockout_flag) AS stockout_rate
           FROM build_fact_inventory GROUP BY store_id) i ON i.store_id = k.store_id
LEFT JOIN clean_stores st ON st.store_id = k.store_id
LEFT JOIN fill_rate f ON f.store_id = k.store_id
