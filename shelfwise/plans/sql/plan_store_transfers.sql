-- uses: risk_segment_latest_only
SELECT * FROM (
WITH sides AS (
  SELECT sku_id, store_id, risk_segment = 'Overstock Risk' AS gives,
    CAST(CASE WHEN risk_segment = 'Overstock Risk' THEN floor(on_hand_units - round_even(45 * avg_daily_demand, 4))
      ELSE ceil(round_even(lt_demand, 4) - on_hand_units) END AS BIGINT) AS units
  FROM risk_segment_latest_only WHERE risk_segment <> 'Healthy'
), single_units AS (
  SELECT sku_id, gives, store_id, row_number() OVER (PARTITION BY sku_id, gives ORDER BY units DESC, store_id) AS place
  FROM (SELECT *, unnest(generate_series(1, units)) AS unit FROM sides WHERE units >= 1)
)
SELECT g.sku_id, g.store_id AS from_store_id, t.store_id AS to_store_id, count(*) AS units
FROM single_units g JOIN single_units t ON t.sku_id = g.sku_id AND t.place = g.place AND g.gives AND NOT t.gives
GROUP BY ALL
)
