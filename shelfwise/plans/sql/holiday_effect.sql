-- uses: build_fact_sales
SELECT holiday_flag, avg(units_sold) AS units_sold FROM build_fact_sales GROUP BY holiday_flag
