-- uses: purchase_order_lines
SELECT po_id, order_date, store_id, sku_id, order_qty,
  coalesce(lead_time_days, CAST(datediff('day', order_date, expected_receipt_date) AS DOUBLE)) AS lead_time_days,
  expected_receipt_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY po_id,
      CASE WHEN po_id IS NULL THEN store_id END, CASE WHEN po_id IS NULL THEN sku_id END,
      CASE WHEN po_id IS NULL THEN order_date END, CASE WHEN po_id IS NULL THEN expected_receipt_date END,
      CASE WHEN po_id IS NULL THEN order_qty END
    ORDER BY _seq) AS rn
  FROM purchase_order_lines
) WHERE rn = 1
