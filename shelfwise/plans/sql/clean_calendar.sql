-- uses:
SELECT date, day_of_week, is_weekend, promo_flag, holiday_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY _seq) AS rn FROM (
    SELECT
      CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?')
           THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
      coalesce(CASE WHEN regexp_full_match(w, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trunc(TRY_CAST(w AS DOUBLE)) AS INTEGER) END, 0) AS day_of_week,
      coalesce(CASE WHEN regexp_full_match(e, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trunc(TRY_CAST(e AS DOUBLE)) AS INTEGER) END, 0) AS is_weekend,
      coalesce(CASE WHEN regexp_full_match(p, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trunc(TRY_CAST(p AS DOUBLE)) AS INTEGER) END, 0) AS promo_flag,
      coalesce(CASE WHEN regexp_full_match(h, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trunc(TRY_CAST(h AS DOUBLE)) AS INTEGER) END, 0) AS holiday_flag,
      _seq
    FROM (
      SELECT _seq,
        regexp_replace(date, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS d,
        regexp_replace(day_of_week, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS w,
        regexp_replace(is_weekend, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS e,
        regexp_replace(promo_flag, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS p,
        regexp_replace(holiday_flag, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS h
      FROM calendar
    )
  )
) WHERE rn = 1
