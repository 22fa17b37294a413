-- uses: store_contribution
SELECT category, CAST(rank AS INTEGER) AS rank, store_id, stockout_days FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY stockout_days DESC, store_id) AS rank FROM store_contribution
) WHERE rank <= 3
