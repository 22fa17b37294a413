-- uses: build_fact_sales
SELECT * FROM build_fact_sales
