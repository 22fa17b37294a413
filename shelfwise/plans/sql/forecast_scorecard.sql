-- uses: forecast_backtest
SELECT model,
  round_even(coalesce(sum(abs(f - units_sold)), 0.0) / greatest(sum(units_sold), 1.0) * 1000, 0) / 1000 AS wape,
  round_even(coalesce(sum(f - units_sold), 0.0) / greatest(sum(units_sold), 1.0) * 1000, 0) / 1000 AS bias
FROM (
  SELECT 'seasonal_naive' AS model, units_sold, coalesce(forecast_naive, 0.0) AS f FROM forecast_backtest
  UNION ALL SELECT 'regression', units_sold, forecast_reg FROM forecast_backtest
) GROUP BY model
