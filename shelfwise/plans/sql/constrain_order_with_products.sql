-- uses: reorder_policy, products_first
SELECT store_id, sku_id, raw_order_qty, moq_units, shelf_life_days,
  CASE WHEN raw_order_qty IS NOT NULL THEN round_even(
    CASE WHEN shelf_life_days IS NOT NULL THEN least(q1, avg_daily_demand * shelf_life_days) ELSE q1 END, 0) END
    AS recommended_order_qty
FROM (
  SELECT r.store_id, r.sku_id, r.raw_order_qty, r.avg_daily_demand, p.moq_units, p.shelf_life_days,
    CASE WHEN r.raw_order_qty > 0 AND p.moq_units IS NOT NULL THEN greatest(r.raw_order_qty, p.moq_units)
         ELSE r.raw_order_qty END AS q1
  FROM reorder_policy r LEFT JOIN products_first p ON p.sku_id = r.sku_id
)
