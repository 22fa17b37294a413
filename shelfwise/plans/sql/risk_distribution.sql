-- uses: risk_segment
SELECT CAST(row_number() OVER (ORDER BY rows DESC, risk_segment) AS INTEGER) AS rank, risk_segment, rows
FROM (SELECT risk_segment, count(*) AS rows FROM risk_segment GROUP BY risk_segment)
