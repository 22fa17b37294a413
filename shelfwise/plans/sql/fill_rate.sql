-- uses: sales_lines
SELECT store_id, sum(units_sold) AS units_sold, sum(true_demand_units) AS true_demand_units,
  sum(units_sold) / nullif(sum(true_demand_units), 0) AS fill_rate
FROM sales_lines WHERE units_sold IS NOT NULL AND true_demand_units IS NOT NULL GROUP BY store_id
