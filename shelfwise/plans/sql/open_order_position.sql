-- uses: order_receipts
SELECT store_id, sku_id, count(*) AS open_orders, sum(order_qty - coalesce(received_units, 0)) AS open_units,
  min(expected_receipt_date) AS next_receipt_date
FROM order_receipts
WHERE order_qty > coalesce(received_units, 0) AND NOT coalesce(is_final, false)
GROUP BY store_id, sku_id
