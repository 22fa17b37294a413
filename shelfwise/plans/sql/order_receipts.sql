-- uses: clean_purchase_orders
SELECT o.*, r.received_units, r.is_final, r.completed_on
FROM clean_purchase_orders o LEFT JOIN (
  SELECT po_id, sum(qty) AS received_units, bool_or(is_final) AS is_final,
    max(CASE WHEN qty > 0 THEN received_date END) AS completed_on
  FROM (
    SELECT
      upper(regexp_replace(po_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS po_id,
      coalesce(CASE WHEN regexp_full_match(trim(received_qty), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(trim(received_qty) AS DOUBLE) END, 0) AS qty,
      coalesce(TRY_CAST(trim(final_delivery) AS DOUBLE) = 1, false) AS is_final,
      CAST(try_strptime(substr(trim(received_date), 1, 10), '%Y-%m-%d') AS DATE) AS received_date,
      row_number() OVER (PARTITION BY receipt_id ORDER BY _seq) AS rn
    FROM goods_receipts
  ) WHERE rn = 1 GROUP BY po_id
) r ON r.po_id = o.po_id
WHERE o.po_id IS NOT NULL
