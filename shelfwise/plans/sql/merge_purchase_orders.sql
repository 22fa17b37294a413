-- uses: clean_purchase_orders
SELECT * FROM clean_purchase_orders
