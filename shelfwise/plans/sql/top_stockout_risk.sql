-- uses: risk_segment
SELECT CAST(row_number() OVER (ORDER BY on_hand_units, store_id, sku_id, date) AS INTEGER) AS rank,
  date, store_id, sku_id, on_hand_units, avg_daily_demand, lead_time_days, lt_demand, risk_segment, recommended_action
FROM risk_segment WHERE risk_segment = 'Stockout Risk'
ORDER BY on_hand_units, store_id, sku_id, date LIMIT 10
