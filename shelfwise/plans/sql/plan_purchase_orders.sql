-- uses: reorder_policy, open_order_position, products_first
SELECT * FROM (
WITH packs AS (
  SELECT upper(trim(sku_id)) AS sku_id, arg_min(struct_pack(v := units_per_case), _seq).v AS pack FROM case_packs GROUP BY 1
), room AS (
  SELECT upper(trim(store_id)) AS store_id, upper(trim(sku_id)) AS sku_id,
    TRY_CAST(arg_min(struct_pack(v := max_store_capacity), _seq).v AS DOUBLE) AS room
  FROM shelf_capacity GROUP BY 1, 2
), needs AS (
  SELECT p.store_id, p.sku_id, p.on_hand_units, coalesce(o.open_units, 0) AS open_units,
    CASE WHEN k.pack >= 1 AND k.pack = floor(k.pack) THEN k.pack ELSE 1 END AS case_units,
    greatest(p.order_up_to_level - p.on_hand_units - coalesce(o.open_units, 0), 0) AS short, c.moq_units,
    round_even(least(p.avg_daily_demand * c.shelf_life_days, r.room), 0) AS cap
  FROM reorder_policy p LEFT JOIN open_order_position o USING (store_id, sku_id) LEFT JOIN products_first c USING (sku_id)
  LEFT JOIN packs k USING (sku_id) LEFT JOIN room r USING (store_id, sku_id)
), whole AS (
  SELECT *, ceil(round_even(CASE WHEN short > 0 THEN greatest(short, moq_units) ELSE 0 END, 0) / case_units) * case_units AS filled
  FROM needs
)
SELECT store_id, sku_id, on_hand_units, open_units, case_units,
  CASE WHEN on_hand_units IS NULL THEN NULL WHEN filled > cap THEN greatest(floor(cap / case_units) * case_units, 0) ELSE filled END AS order_qty
FROM whole
)
