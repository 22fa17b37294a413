-- uses: build_fact_inventory
SELECT CAST(row_number() OVER (ORDER BY stockout_days DESC, store_id, sku_id) AS INTEGER) AS rank,
  store_id, sku_id, stockout_days FROM (
  SELECT store_id, sku_id, CAST(sum(stockout_flag) AS BIGINT) AS stockout_days FROM build_fact_inventory GROUP BY store_id, sku_id
) ORDER BY stockout_days DESC, store_id, sku_id LIMIT 10
