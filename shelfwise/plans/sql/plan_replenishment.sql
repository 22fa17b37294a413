-- uses: policy_impact
SELECT metric, round_even(value * 1000, 0) / 1000 AS value FROM (
  SELECT 'stockout_days_avoided' AS metric, coalesce(CAST(sum(stockout_days_avoided) AS DOUBLE), 0.0) AS value FROM policy_impact
  UNION ALL SELECT 'lost_units_avoided_base', coalesce(sum(lost_units_avoided_base), 0.0) FROM policy_impact
  UNION ALL SELECT 'lost_units_avoided_best', coalesce(sum(lost_units_avoided_best), 0.0) FROM policy_impact
  UNION ALL SELECT 'lost_units_avoided_worst', coalesce(sum(lost_units_avoided_worst), 0.0) FROM policy_impact
  UNION ALL SELECT 'lost_sales_value_base', coalesce(sum(lost_sales_value_base), 0.0) FROM policy_impact
  UNION ALL SELECT 'lost_sales_value_best', coalesce(sum(lost_sales_value_best), 0.0) FROM policy_impact
  UNION ALL SELECT 'lost_sales_value_worst', coalesce(sum(lost_sales_value_worst), 0.0) FROM policy_impact
  UNION ALL SELECT 'inventory_value_change', coalesce(sum(inventory_value_change), 0.0) FROM policy_impact
)
