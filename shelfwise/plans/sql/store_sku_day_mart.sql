-- uses: build_fact_sales, build_fact_inventory, build_replenishment_inputs
SELECT coalesce(s.date, i.date) AS date, coalesce(s.store_id, i.store_id) AS store_id, coalesce(s.sku_id, i.sku_id) AS sku_id,
  s.units_sold, s.revenue, i.on_hand_units, i.stockout_flag, i.days_of_cover,
  r.avg_daily_demand, r.reorder_point, r.safety_stock, r.recommended_order_qty
FROM build_fact_sales s
FULL OUTER JOIN build_fact_inventory i ON i.date = s.date AND i.store_id = s.store_id AND i.sku_id = s.sku_id
LEFT JOIN build_replenishment_inputs r ON r.store_id = coalesce(s.store_id, i.store_id) AND r.sku_id = coalesce(s.sku_id, i.sku_id)
