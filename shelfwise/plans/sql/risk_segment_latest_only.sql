-- uses: risk_segment
SELECT * FROM risk_segment WHERE date = (SELECT max(date) FROM risk_segment)
