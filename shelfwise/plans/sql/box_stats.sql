-- uses: build_fact_sales
SELECT q.n, q.q1, q.med AS median, q.q3, q.q3 - q.q1 AS iqr,
  (SELECT min(units_sold) FROM build_fact_sales WHERE units_sold >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  (SELECT max(units_sold) FROM build_fact_sales WHERE units_sold <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  CASE WHEN q.n > 0 THEN (SELECT count(*) FROM build_fact_sales
    WHERE units_sold < q.q1 - 1.5 * (q.q3 - q.q1) OR units_sold > q.q3 + 1.5 * (q.q3 - q.q1)) END AS outliers
FROM (
  SELECT count(units_sold) AS n, quantile_cont(units_sold, 0.25) AS q1, quantile_cont(units_sold, 0.5) AS med,
    quantile_cont(units_sold, 0.75) AS q3
  FROM build_fact_sales
) q
