-- uses: build_fact_sales
SELECT sku_id, unit_price, unit_price * (1 - sm / nullif(sr, 0)) AS unit_cost FROM (
  SELECT sku_id, avg(CASE WHEN units_sold > 0 THEN revenue / units_sold END) AS unit_price,
    CAST(sum(CASE WHEN revenue IS NOT NULL AND margin_proxy IS NOT NULL THEN CAST(margin_proxy AS DECIMAL(28,3)) END) AS DOUBLE) AS sm,
    CAST(sum(CASE WHEN revenue IS NOT NULL AND margin_proxy IS NOT NULL THEN CAST(revenue AS DECIMAL(28,3)) END) AS DOUBLE) AS sr
  FROM build_fact_sales GROUP BY sku_id
)
