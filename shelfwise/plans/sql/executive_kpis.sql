-- uses: build_fact_sales, build_fact_inventory, sales_lines, risk_segment_latest_only
SELECT 'total_units_sold' AS metric, CAST(sum(units_sold) AS DOUBLE) AS value FROM build_fact_sales
UNION ALL SELECT 'total_revenue', CAST(sum(CAST(revenue AS DECIMAL(28,3))) AS DOUBLE) FROM build_fact_sales
UNION ALL SELECT 'fill_rate', sum(units_sold) / nullif(sum(true_demand_units), 0) FROM sales_lines
  WHERE units_sold IS NOT NULL AND true_demand_units IS NOT NULL
UNION ALL SELECT 'stockout_rate', avg(stockout_flag) FROM build_fact_inventory
UNION ALL SELECT 'series_at_stockout_risk', CAST(count(*) AS DOUBLE) FROM risk_segment_latest_only WHERE risk_segment = 'Stockout Risk'
