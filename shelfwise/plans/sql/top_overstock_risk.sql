-- uses: risk_segment
SELECT CAST(row_number() OVER (ORDER BY doh DESC, store_id, sku_id, date) AS INTEGER) AS rank,
  date, store_id, sku_id, on_hand_units, avg_daily_demand, doh, risk_segment, recommended_action
FROM risk_segment WHERE risk_segment = 'Overstock Risk'
ORDER BY doh DESC, store_id, sku_id, date LIMIT 10
