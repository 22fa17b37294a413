-- uses: build_fact_sales
SELECT v.date, v.store_id, v.sku_id, coalesce(v.units_sold, 0.0) AS units_sold,
  CASE WHEN w.date IS NOT NULL THEN coalesce(w.units_sold, 0.0) END AS forecast_naive
FROM build_fact_sales v
LEFT JOIN build_fact_sales w ON w.store_id = v.store_id AND w.sku_id = v.sku_id AND w.date = v.date - 7
WHERE v.date > (SELECT max(date) - 28 FROM build_fact_sales)
