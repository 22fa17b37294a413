-- uses: demand_stats, service_levels, build_fact_sales, purchase_orders_as_of
SELECT d.store_id, d.sku_id,
  round_even(d.avg_daily_demand * 1000, 0) / 1000 AS avg_daily_demand,
  round_even(d.demand_std_dev * 1000, 0) / 1000 AS demand_std_dev,
  l.lead_time_days,
  v.service_level_target,
  round_even((d.avg_daily_demand * l.lead_time_days + v.z * d.demand_std_dev * sqrt(l.lead_time_days)) * 100, 0) / 100 AS reorder_point,
  round_even(v.z * d.demand_std_dev * sqrt(l.lead_time_days) * 100, 0) / 100 AS safety_stock,
  CAST(greatest(ceil(d.avg_daily_demand * 28), 0) AS DOUBLE) AS recommended_order_qty
FROM demand_stats d
JOIN (
  SELECT s.store_id, s.sku_id,
    greatest(coalesce(o.m, (SELECT median(lead_time_days) FROM purchase_orders_as_of WHERE lead_time_days IS NOT NULL), 3.0), 0.0) AS lead_time_days
  FROM (SELECT DISTINCT store_id, sku_id FROM build_fact_sales) s
  LEFT JOIN (SELECT store_id, sku_id, median(lead_time_days) AS m FROM purchase_orders_as_of
             WHERE lead_time_days IS NOT NULL GROUP BY store_id, sku_id) o
    ON o.store_id = s.store_id AND o.sku_id = s.sku_id
) l ON l.store_id = d.store_id AND l.sku_id = d.sku_id
JOIN service_levels v ON v.sku_id = d.sku_id
