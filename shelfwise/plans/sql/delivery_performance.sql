-- uses: order_receipts
SELECT store_id, sku_id, count(*) AS orders, median(lead_time_days) AS planned_lead_days,
  CAST(median(datediff('day', order_date, completed_on)) AS DOUBLE) AS realized_lead_days,
  avg(CAST(completed_on <= expected_receipt_date AS INTEGER)) AS on_time_rate,
  avg(CAST(received_units >= order_qty AS INTEGER)) AS in_full_rate
FROM order_receipts
WHERE received_units IS NOT NULL AND (is_final OR received_units >= order_qty)
GROUP BY store_id, sku_id
