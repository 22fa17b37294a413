-- uses: build_fact_sales, build_fact_inventory, build_replenishment_inputs
SELECT 'fact_sales_rows' AS metric, count(*) AS value FROM build_fact_sales
UNION ALL SELECT 'fact_inventory_rows', count(*) FROM build_fact_inventory
UNION ALL SELECT 'replenishment_rows', count(*) FROM build_replenishment_inputs
UNION ALL SELECT 'outliers', count(*) FROM build_fact_sales WHERE outlier_flag
