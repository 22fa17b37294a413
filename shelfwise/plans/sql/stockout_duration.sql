-- uses: build_fact_inventory, inventory_snapshot
SELECT s.store_id, s.sku_id, min(s.date) AS start_date, max(s.date) AS end_date, count(*) AS days,
  count(*) FILTER (WHERE r.first_read IS NULL OR s.date < r.first_read) AS unread_days,
  max(s.date) = (SELECT max(date) FROM build_fact_inventory) AS ongoing
FROM (
  SELECT *, count(*) FILTER (WHERE stockout_flag = 0) OVER (PARTITION BY store_id, sku_id ORDER BY date) AS run
  FROM build_fact_inventory
) s
LEFT JOIN (
  SELECT store_id, sku_id, min(date) AS first_read FROM inventory_snapshot WHERE on_hand_close IS NOT NULL GROUP BY ALL
) r ON r.store_id = s.store_id AND r.sku_id = s.sku_id
WHERE s.stockout_flag = 1
GROUP BY s.store_id, s.sku_id, s.run
