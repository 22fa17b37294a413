-- uses: build_replenishment_inputs, current_inventory, sku_unit_price_cost
SELECT store_id, sku_id, avg_daily_demand, demand_std_dev, lead_time_days, service_level_target, z,
  safety_stock, reorder_point, on_hand_units, order_up_to_level, raw_order_qty,
  round_even(raw_order_qty, 0) AS recommended_order_qty, unit_price, unit_cost
FROM (
  SELECT r.store_id, r.sku_id, r.avg_daily_demand, r.demand_std_dev, r.lead_time_days, r.service_level_target,
    z.z,
    z.z * r.demand_std_dev * sqrt(r.lead_time_days) AS safety_stock,
    r.avg_daily_demand * r.lead_time_days + z.z * r.demand_std_dev * sqrt(r.lead_time_days) AS reorder_point,
    c.on_hand_units,
    30 * r.avg_daily_demand AS order_up_to_level,
    CASE WHEN c.on_hand_units IS NOT NULL THEN greatest(30 * r.avg_daily_demand - c.on_hand_units, 0.0) END AS raw_order_qty,
    p.unit_price, p.unit_cost
  FROM build_replenishment_inputs r
  JOIN (VALUES (0.94, 1.5547735945968528), (0.95, 1.6448536269514715), (0.96, 1.7506860712521695),
               (0.97, 1.8807936081512504)) z(level, z) ON z.level = r.service_level_target
  LEFT JOIN current_inventory c ON c.store_id = r.store_id AND c.sku_id = r.sku_id
  LEFT JOIN sku_unit_price_cost p ON p.sku_id = r.sku_id
)
