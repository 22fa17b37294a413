-- uses: executive_kpis, forecast_scorecard, risk_segment_latest_only, replenishment_planner_view
SELECT 'executive_summary' AS view, metric, CAST(value AS DOUBLE) AS value FROM executive_kpis
UNION ALL SELECT 'forecast_explorer', model || '_wape', wape FROM forecast_scorecard
UNION ALL SELECT 'forecast_explorer', model || '_bias', bias FROM forecast_scorecard
UNION ALL SELECT 'risk_monitor', risk_segment, count(*) FROM risk_segment_latest_only GROUP BY risk_segment
UNION ALL SELECT 'replenishment_planner', 'series_below_reorder_point', count(*) FILTER (below_reorder_point) FROM replenishment_planner_view
UNION ALL SELECT 'replenishment_planner', 'total_recommended_order_qty', coalesce(sum(recommended_order_qty), 0.0) FROM replenishment_planner_view
UNION ALL SELECT 'replenishment_planner', 'forecast_28d_units', coalesce(sum(forecast_28d), 0.0) FROM replenishment_planner_view
