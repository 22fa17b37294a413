-- uses: build_fact_sales
SELECT date, coalesce(sum(units_sold), 0.0) AS units_sold FROM build_fact_sales GROUP BY date
