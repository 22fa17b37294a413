-- uses: ingest_inventory_stream
SELECT date, store_id, sku_id, _seq FROM ingest_inventory_stream WHERE on_hand_close = 0
