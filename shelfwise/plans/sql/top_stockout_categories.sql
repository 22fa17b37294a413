-- uses: risk_segment
SELECT CAST(row_number() OVER (ORDER BY stockout_rate DESC, category) AS INTEGER) AS rank, category, stockout_rate
FROM (SELECT category, avg(stockout_flag) AS stockout_rate FROM risk_segment GROUP BY category)
ORDER BY stockout_rate DESC, category LIMIT 2
