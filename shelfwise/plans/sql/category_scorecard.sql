-- uses: forecast_backtest
SELECT row_number() OVER (ORDER BY wape, category) AS rank, * FROM (
  SELECT substr(b.sku_id, 1, 3) AS category,
    round_even(sum(abs(forecast_reg - units_sold)) / greatest(sum(units_sold), 1.0) * 1000, 0) / 1000 AS wape,
    round_even(avg(CASE WHEN units_sold <> 0 THEN abs(forecast_reg - units_sold) / units_sold END) * 1000, 0) / 1000 AS mape,
    round_even(sum(forecast_reg - units_sold) / greatest(sum(units_sold), 1.0) * 1000, 0) / 1000 AS bias
  FROM forecast_backtest b
  GROUP BY ALL
)
