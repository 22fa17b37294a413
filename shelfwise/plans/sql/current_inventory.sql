-- uses: build_replenishment_inputs, build_fact_inventory
SELECT r.store_id, r.sku_id, l.date AS as_of_date, l.on_hand_units
FROM build_replenishment_inputs r
LEFT JOIN (
  SELECT store_id, sku_id, date, on_hand_units FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, sku_id ORDER BY date DESC) AS rn FROM build_fact_inventory
  ) WHERE rn = 1
) l ON l.store_id = r.store_id AND l.sku_id = r.sku_id
