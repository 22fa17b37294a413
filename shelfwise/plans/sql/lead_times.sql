-- uses: build_fact_sales, clean_purchase_orders
SELECT s.store_id, s.sku_id,
  greatest(coalesce(o.m, (SELECT median(lead_time_days) FROM clean_purchase_orders WHERE lead_time_days IS NOT NULL), 3.0), 0.0) AS lead_time_days,
  CASE WHEN o.m IS NOT NULL THEN 'series'
       WHEN (SELECT count(lead_time_days) FROM clean_purchase_orders) > 0 THEN 'global'
       ELSE 'default' END AS source
FROM (SELECT DISTINCT store_id, sku_id FROM build_fact_sales) s
LEFT JOIN (
  SELECT store_id, sku_id, median(lead_time_days) AS m FROM clean_purchase_orders
  WHERE lead_time_days IS NOT NULL GROUP BY store_id, sku_id
) o ON o.store_id = s.store_id AND o.sku_id = s.sku_id
