-- uses: reorder_policy, risk_segment_latest_only, forward_forecast
SELECT p.store_id, p.sku_id, p.on_hand_units, p.reorder_point, p.recommended_order_qty, r.risk_segment, f.forecast_28d,
  coalesce(p.on_hand_units < p.reorder_point, false) AS below_reorder_point
FROM reorder_policy p
LEFT JOIN risk_segment_latest_only r ON r.store_id = p.store_id AND r.sku_id = p.sku_id
LEFT JOIN (SELECT store_id, sku_id, sum(forecast_reg) AS forecast_28d FROM forward_forecast GROUP BY store_id, sku_id) f
  ON f.store_id = p.store_id AND f.sku_id = p.sku_id
