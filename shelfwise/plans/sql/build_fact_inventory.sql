-- uses: inventory_snapshot, recent_sales_demand
SELECT f.date, f.store_id, f.sku_id, f.on_hand_units,
  CAST(f.on_hand_units = 0 AS INTEGER) AS stockout_flag,
  CASE WHEN r.d > 0 THEN round_even(f.on_hand_units / r.d * 1000, 0) / 1000 ELSE 0.0 END AS days_of_cover
FROM (
  SELECT g.date, g.store_id, g.sku_id,
    coalesce(last_value(s.on_hand_close IGNORE NULLS) OVER (
      PARTITION BY g.store_id, g.sku_id ORDER BY g.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS on_hand_units
  FROM (
    SELECT s.store_id, s.sku_id, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT DISTINCT store_id, sku_id FROM inventory_snapshot) s,
         (SELECT min(date) AS lo, max(date) AS hi FROM inventory_snapshot) b
  ) g
  LEFT JOIN inventory_snapshot s ON s.store_id = g.store_id AND s.sku_id = g.sku_id AND s.date = g.date
) f
LEFT JOIN recent_sales_demand r ON r.store_id = f.store_id AND r.sku_id = f.sku_id
