-- uses: demand_stats, lead_times, service_levels
SELECT d.store_id, d.sku_id,
  round_even(d.avg_daily_demand * 1000, 0) / 1000 AS avg_daily_demand,
  round_even(d.demand_std_dev * 1000, 0) / 1000 AS demand_std_dev,
  l.lead_time_days,
  v.service_level_target,
  round_even((d.avg_daily_demand * l.lead_time_days + v.z * d.demand_std_dev * sqrt(l.lead_time_days)) * 100, 0) / 100 AS reorder_point,
  round_even(v.z * d.demand_std_dev * sqrt(l.lead_time_days) * 100, 0) / 100 AS safety_stock,
  CAST(greatest(ceil(d.avg_daily_demand * 28), 0) AS DOUBLE) AS recommended_order_qty
FROM demand_stats d
JOIN lead_times l ON l.store_id = d.store_id AND l.sku_id = d.sku_id
JOIN service_levels v ON v.sku_id = d.sku_id
