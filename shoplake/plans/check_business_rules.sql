-- Order fact business rules; nulls never violate a rule.
SELECT 'negative_amount' AS check_name, 'fact_orders' AS table_name, 'net_amount' AS column_name, 'HIGH' AS severity,
       count(*) FILTER (WHERE net_amount < 0) AS affected_rows, count(*) FILTER (WHERE net_amount < 0) = 0 AS passed
FROM fact_orders
UNION ALL
SELECT 'future_order', 'fact_orders', 'order_date_key', 'MEDIUM',
       count(*) FILTER (WHERE strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE > {REPORT_DAY}),
       count(*) FILTER (WHERE strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE > {REPORT_DAY}) = 0
FROM fact_orders
UNION ALL
SELECT 'invalid_quantity', 'fact_orders', 'quantity', 'HIGH',
       count(*) FILTER (WHERE quantity <= 0), count(*) FILTER (WHERE quantity <= 0) = 0
FROM fact_orders
