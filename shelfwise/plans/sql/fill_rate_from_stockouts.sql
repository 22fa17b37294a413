-- uses: build_fact_sales, risk_segment
SELECT store_id, u AS units_sold, l AS lost_units, u / nullif(u + l, 0) AS fill_rate FROM (
  SELECT k.store_id, coalesce(s.u, 0.0) AS u, coalesce(r.l, 0.0) AS l
  FROM (SELECT store_id FROM build_fact_sales UNION SELECT store_id FROM risk_segment) k
  LEFT JOIN (SELECT store_id, sum(units_sold) AS u FROM build_fact_sales GROUP BY store_id) s ON s.store_id = k.store_id
  LEFT JOIN (SELECT store_id, sum(lost_sales_units) AS l FROM risk_segment GROUP BY store_id) r ON r.store_id = k.store_id
)
