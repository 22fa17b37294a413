-- uses: build_fact_inventory, build_replenishment_inputs
SELECT date, store_id, sku_id, category, on_hand_units, stockout_flag, avg_daily_demand, lead_time_days, doh, lt_demand,
  risk_segment,
  CASE risk_segment WHEN 'Stockout Risk' THEN 'Replenish / Expedite'
       WHEN 'Overstock Risk' THEN 'Transfer / Discount / Reduce Reorder' ELSE 'Maintain' END AS recommended_action,
  CASE WHEN stockout_flag = 1 THEN avg_daily_demand ELSE 0.0 END AS lost_sales_units
FROM (
  SELECT *, CASE WHEN on_hand_units < lt_demand THEN 'Stockout Risk' WHEN doh > 45 THEN 'Overstock Risk' ELSE 'Healthy' END AS risk_segment
  FROM (
    SELECT f.date, f.store_id, f.sku_id, substr(f.sku_id, 1, 3) AS category, f.on_hand_units, f.stockout_flag,
      r.avg_daily_demand, r.lead_time_days,
      CASE WHEN r.avg_daily_demand <> 0 THEN round_even(f.on_hand_units / r.avg_daily_demand * 1000, 0) / 1000 END AS doh,
      r.avg_daily_demand * r.lead_time_days AS lt_demand
    FROM build_fact_inventory f
    LEFT JOIN build_replenishment_inputs r ON r.store_id = f.store_id AND r.sku_id = f.sku_id
  )
)
