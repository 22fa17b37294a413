-- uses:
SELECT
  upper(regexp_replace(sku_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS sku_id,
  CASE WHEN category IS NULL THEN 'unknown'
       ELSE regexp_replace(lower(regexp_replace(category, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')),
                           '[\s\p{Z}\x{0B}\x{85}]+', '_', 'g') END AS category,
  CASE WHEN isnan(price) THEN NULL ELSE CAST(price AS DOUBLE) END AS price,
  CASE WHEN isnan(cost) THEN NULL ELSE CAST(cost AS DOUBLE) END AS cost,
  CASE WHEN isnan(shelf_life_days) THEN NULL ELSE CAST(shelf_life_days AS DOUBLE) END AS shelf_life_days,
  CASE WHEN isnan(moq_units) THEN NULL ELSE CAST(moq_units AS DOUBLE) END AS moq_units,
  _seq
FROM products
