-- uses: build_fact_sales
SELECT promo_flag, avg(units_sold) AS units_sold FROM build_fact_sales GROUP BY promo_flag
