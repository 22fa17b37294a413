-- uses: store_contribution
SELECT CAST(row_number() OVER (ORDER BY stockout_days DESC, store_id) AS INTEGER) AS rank, store_id, stockout_days FROM (
  SELECT store_id, CAST(sum(stockout_days) AS BIGINT) AS stockout_days FROM store_contribution GROUP BY store_id
) ORDER BY stockout_days DESC, store_id LIMIT 10
