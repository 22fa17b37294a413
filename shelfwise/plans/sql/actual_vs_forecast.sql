-- uses: forecast_backtest
SELECT date, sum(units_sold) AS actual, coalesce(sum(forecast_naive), 0.0) AS forecast_naive, sum(forecast_reg) AS forecast_reg
FROM forecast_backtest GROUP BY date
