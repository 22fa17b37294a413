-- uses: risk_segment, top_stockout_categories
SELECT category, store_id, CAST(sum(stockout_flag) AS BIGINT) AS stockout_days
FROM risk_segment WHERE category IN (SELECT category FROM top_stockout_categories) GROUP BY category, store_id
