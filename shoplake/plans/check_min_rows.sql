-- Required tables and their row counts; a missing table and the product list are critical.
WITH c AS (
    SELECT 'order_headers' AS table_name, count(*) AS n FROM order_headers
    UNION ALL SELECT 'order_lines', count(*) FROM order_lines
    UNION ALL SELECT 'order_assignments', count(*) FROM order_assignments
    UNION ALL SELECT 'delivery_delays', count(*) FROM delivery_delays
    UNION ALL SELECT 'campaign_transactions', count(*) FROM campaign_transactions
    UNION ALL SELECT 'campaign_master', count(*) FROM campaign_master
    UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
    UNION ALL SELECT 'merchant_master', count(*) FROM merchant_master
    UNION ALL SELECT 'staff_master', count(*) FROM staff_master
    UNION ALL SELECT 'customer_profiles', count(*) FROM customer_profiles
    UNION ALL SELECT 'customer_jobs', count(*) FROM customer_jobs
    UNION ALL SELECT 'customer_cards', count(*) FROM customer_cards
)
SELECT 'min_rows' AS check_name, table_name, CAST(NULL AS VARCHAR) AS column_name,
       CASE WHEN table_name = 'product_catalog' THEN 'CRITICAL' ELSE 'MEDIUM' END AS severity,
       n AS affected_rows, n >= 1 AS passed
FROM c
UNION ALL
SELECT 'min_rows', 'dim_region', NULL, 'CRITICAL', 0, FALSE
