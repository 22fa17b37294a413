-- uses: build_fact_sales, products_first
SELECT sku_id, category, service_level_target,
  CASE service_level_target WHEN 0.94 THEN 1.5547735945968528 WHEN 0.95 THEN 1.6448536269514715
       WHEN 0.96 THEN 1.7506860712521695 WHEN 0.97 THEN 1.8807936081512504 END AS z
FROM (
  SELECT s.sku_id, coalesce(p.category, 'unknown') AS category,
    CASE coalesce(p.category, 'unknown')
      WHEN 'dairy' THEN 0.95 WHEN 'grocery' THEN 0.97 WHEN 'snacks' THEN 0.96 WHEN 'beverages' THEN 0.96
      WHEN 'home_care' THEN 0.94 WHEN 'personal_care' THEN 0.94 ELSE 0.95 END AS service_level_target
  FROM (SELECT DISTINCT sku_id FROM build_fact_sales) s
  LEFT JOIN products_first p ON p.sku_id = s.sku_id
)
