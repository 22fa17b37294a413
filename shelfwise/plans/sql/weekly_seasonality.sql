-- uses: build_fact_sales
SELECT day_of_week, avg(units_sold) AS units_sold FROM build_fact_sales GROUP BY day_of_week
