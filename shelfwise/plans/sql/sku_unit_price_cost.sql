-- uses: build_fact_sales
SELECT sku_id, unit_price, unit_price * (1 - m) AS unit_cost FROM (
  SELECT sku_id, avg(CASE WHEN units_sold > 0 THEN revenue / units_sold END) AS unit_price, avg(margin_proxy) AS m
  FROM build_fact_sales GROUP BY sku_id
)
