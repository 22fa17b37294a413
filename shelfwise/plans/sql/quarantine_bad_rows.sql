-- uses:
WITH v AS (
  SELECT 'sales_daily' AS feed, 'date' AS column_name, date AS raw, 'date' AS kind FROM sales_daily
  UNION ALL SELECT 'sales_daily', 'units_sold', units_sold, 'number' FROM sales_daily
  UNION ALL SELECT 'sales_daily', 'true_demand_units', true_demand_units, 'number' FROM sales_daily
  UNION ALL SELECT 'inventory_daily', 'date', date, 'date' FROM inventory_daily
  UNION ALL SELECT 'inventory_daily', 'on_hand_close', on_hand_close, 'number' FROM inventory_daily
  UNION ALL SELECT 'calendar', 'date', date, 'date' FROM calendar
  UNION ALL SELECT 'calendar', 'day_of_week', day_of_week, 'number' FROM calendar
  UNION ALL SELECT 'calendar', 'is_weekend', is_weekend, 'number' FROM calendar
  UNION ALL SELECT 'calendar', 'promo_flag', promo_flag, 'number' FROM calendar
  UNION ALL SELECT 'calendar', 'holiday_flag', holiday_flag, 'number' FROM calendar
  UNION ALL SELECT 'stores', 'city_tier', city_tier, 'number' FROM stores
  UNION ALL SELECT 'purchase_orders', 'order_date', order_date, 'date' FROM purchase_orders
  UNION ALL SELECT 'purchase_orders', 'expected_receipt_date', expected_receipt_date, 'date' FROM purchase_orders
  UNION ALL SELECT 'purchase_orders', 'order_qty', order_qty, 'number' FROM purchase_orders
  UNION ALL SELECT 'purchase_orders', 'lead_time_days', lead_time_days, 'number' FROM purchase_orders
), t AS (
  SELECT feed, column_name, kind, regexp_replace(raw, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS s FROM v
)
SELECT feed, column_name,
  count(*) FILTER (WHERE s IS NULL OR s = '') AS missing,
  count(*) FILTER (WHERE s IS NOT NULL AND s <> '' AND (
    (kind = 'number' AND NOT regexp_full_match(s, '[+-]?(\d+(\.\d*)?|\.\d+)'))
    OR (kind = 'date' AND NOT (regexp_full_match(s, '\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?')
                               AND try_strptime(substr(s, 1, 10), '%Y-%m-%d') IS NOT NULL)))) AS unparseable
FROM t GROUP BY feed, column_name
