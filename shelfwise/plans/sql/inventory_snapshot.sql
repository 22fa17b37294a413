-- uses: inventory_readings
SELECT store_id, sku_id, date, on_hand_close FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, sku_id, date ORDER BY _seq DESC) AS rn
  FROM inventory_readings
) WHERE rn = 1
