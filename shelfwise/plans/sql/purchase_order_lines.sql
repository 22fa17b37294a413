-- uses:
SELECT
  upper(regexp_replace(po_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS po_id,
  CASE WHEN regexp_full_match(od, '\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?')
       THEN CAST(try_strptime(substr(od, 1, 10), '%Y-%m-%d') AS DATE) END AS order_date,
  upper(regexp_replace(store_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS store_id,
  upper(regexp_replace(sku_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS sku_id,
  CASE WHEN regexp_full_match(q, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(q AS DOUBLE) END AS order_qty,
  CASE WHEN regexp_full_match(l, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(l AS DOUBLE) END AS lead_time_days,
  CASE WHEN regexp_full_match(rd, '\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?')
       THEN CAST(try_strptime(substr(rd, 1, 10), '%Y-%m-%d') AS DATE) END AS expected_receipt_date,
  _seq
FROM (
  SELECT *,
    regexp_replace(order_date, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS od,
    regexp_replace(expected_receipt_date, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS rd,
    regexp_replace(order_qty, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS q,
    regexp_replace(lead_time_days, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS l
  FROM purchase_orders
)
