-- uses: reorder_policy
SELECT store_id, sku_id, flag AS baseline_stockout_flag, flag * 30 AS stockout_days_base, flag * 30 AS stockout_days_avoided,
  base AS lost_units_avoided_base, base * 1.2 AS lost_units_avoided_best, base * 0.8 AS lost_units_avoided_worst,
  base * unit_price AS lost_sales_value_base, base * 1.2 * unit_price AS lost_sales_value_best,
  base * 0.8 * unit_price AS lost_sales_value_worst,
  on_hand_units * unit_cost AS inventory_value_before,
  (on_hand_units + recommended_order_qty) * unit_cost AS inventory_value_after,
  (on_hand_units + recommended_order_qty) * unit_cost - on_hand_units * unit_cost AS inventory_value_change
FROM (
  SELECT *, CASE WHEN flag = 1 THEN avg_daily_demand * lead_time_days ELSE 0.0 END AS base FROM (
    SELECT *, CAST(CASE WHEN on_hand_units < reorder_point THEN 1 ELSE 0 END AS INTEGER) AS flag FROM reorder_policy
  )
)
