-- uses: clean_products
SELECT sku_id, category, price, cost, shelf_life_days, moq_units FROM (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY _seq) AS rn
  FROM clean_products WHERE sku_id IS NOT NULL
) WHERE rn = 1
