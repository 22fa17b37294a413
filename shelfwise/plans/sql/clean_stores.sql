-- uses:
SELECT store_id, region, city_tier, store_size FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY _seq) AS rn FROM (
    SELECT
      upper(regexp_replace(store_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS store_id,
      upper(regexp_replace(region, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS region,
      CASE WHEN regexp_full_match(t, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(t AS DOUBLE) END AS city_tier,
      upper(regexp_replace(store_size, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS store_size,
      _seq
    FROM (SELECT *, regexp_replace(city_tier, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS t FROM stores)
  )
) WHERE rn = 1
