-- References without a target row: fact ids against current dimensions and calendar, staging order ids against headers.
SELECT check_name, table_name, column_name, severity, affected_rows, affected_rows = 0 AS passed FROM (
SELECT 'foreign_key' AS check_name, 'fact_orders' AS table_name, 'customer_id' AS column_name, 'CRITICAL' AS severity,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE is_current)) AS affected_rows
FROM fact_orders
UNION ALL SELECT 'foreign_key', 'fact_orders', 'product_id', 'CRITICAL',
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE is_current)) FROM fact_orders
UNION ALL SELECT 'foreign_key', 'fact_orders', 'merchant_id', 'CRITICAL',
       count(*) FILTER (WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM dim_merchant WHERE is_current)) FROM fact_orders
UNION ALL SELECT 'foreign_key', 'fact_orders', 'staff_id', 'CRITICAL',
       count(*) FILTER (WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM dim_staff WHERE is_current)) FROM fact_orders
UNION ALL SELECT 'foreign_key', 'fact_orders', 'campaign_id', 'CRITICAL',
       count(*) FILTER (WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM dim_campaign WHERE is_current)) FROM fact_orders
UNION ALL SELECT 'foreign_key', 'fact_orders', 'order_date_key', 'CRITICAL',
       count(*) FILTER (WHERE order_date_key IS NOT NULL AND order_date_key NOT IN (SELECT date_key FROM dim_date)) FROM fact_orders
UNION ALL SELECT 'foreign_key', 'fact_orders', 'estimated_arrival_key', 'CRITICAL',
       count(*) FILTER (WHERE estimated_arrival_key IS NOT NULL AND estimated_arrival_key NOT IN (SELECT date_key FROM dim_date)) FROM fact_orders
UNION ALL SELECT 'foreign_key', 'order_lines', 'order_id', 'CRITICAL',
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) FROM order_lines
UNION ALL SELECT 'foreign_key', 'order_assignments', 'order_id', 'CRITICAL',
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) FROM order_assignments
UNION ALL SELECT 'foreign_key', 'delivery_delays', 'order_id', 'CRITICAL',
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) FROM delivery_delays
UNION ALL SELECT 'foreign_key', 'campaign_transactions', 'order_id', 'CRITICAL',
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) FROM campaign_transactions
)
