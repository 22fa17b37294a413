-- uses:
SELECT feed, rows, '' AS missing_columns, parsed_dates,
  rows > 0 AND (parsed_dates IS NULL OR parsed_dates > 0) AS ok
FROM (
  SELECT 'sales_daily' AS feed, count(*) AS rows, CAST(count(d) AS BIGINT) AS parsed_dates FROM (
    SELECT CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?')
      THEN try_strptime(substr(t, 1, 10), '%Y-%m-%d') END AS d
    FROM (SELECT regexp_replace(date, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS t FROM sales_daily))
  UNION ALL SELECT 'inventory_daily', count(*), CAST(count(d) AS BIGINT) FROM (
    SELECT CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?')
      THEN try_strptime(substr(t, 1, 10), '%Y-%m-%d') END AS d
    FROM (SELECT regexp_replace(date, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS t FROM inventory_daily))
  UNION ALL SELECT 'calendar', count(*), CAST(count(d) AS BIGINT) FROM (
    SELECT CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?')
      THEN try_strptime(substr(t, 1, 10), '%Y-%m-%d') END AS d
    FROM (SELECT regexp_replace(date, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS t FROM calendar))
  UNION ALL SELECT 'products', count(*), CAST(NULL AS BIGINT) FROM products
  UNION ALL SELECT 'stores', count(*), CAST(NULL AS BIGINT) FROM stores
  UNION ALL SELECT 'purchase_orders', count(*), CAST(NULL AS BIGINT) FROM purchase_orders
)
