-- uses:
SELECT date, store_id, sku_id, sum(coalesce(units_sold, 0.0)) AS units_sold FROM (
  SELECT
    CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?')
         THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
    upper(regexp_replace(store_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS store_id,
    upper(regexp_replace(sku_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS sku_id,
    CASE WHEN regexp_full_match(u, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(u AS DOUBLE) END AS units_sold
  FROM (
    SELECT *,
      regexp_replace(date, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS d,
      regexp_replace(units_sold, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS u
    FROM (SELECT DISTINCT * FROM sales_daily)
  )
) WHERE date IS NOT NULL GROUP BY date, store_id, sku_id
