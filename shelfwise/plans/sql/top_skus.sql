-- uses: build_fact_sales
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, sku_id) AS INTEGER) AS rank, sku_id, units_sold, revenue FROM (
  SELECT sku_id, coalesce(sum(units_sold), 0.0) AS units_sold,
    coalesce(CAST(sum(CAST(revenue AS DECIMAL(28,3))) AS DOUBLE), 0.0) AS revenue
  FROM build_fact_sales GROUP BY sku_id
) ORDER BY revenue DESC, sku_id LIMIT 10
