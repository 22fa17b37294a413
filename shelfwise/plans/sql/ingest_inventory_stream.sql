-- uses: inventory_readings
SELECT date, store_id, sku_id, on_hand_close, _seq FROM (
  SELECT *, row_number() OVER (PARTITION BY date, store_id, sku_id ORDER BY _seq DESC) AS rn FROM inventory_readings
) WHERE rn = 1
