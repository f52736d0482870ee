-- Repeated raw business keys per staging table; nulls ignored.
WITH k AS (
    SELECT 'order_headers' AS table_name, 'order_id' AS column_name, order_id AS v FROM order_headers
    UNION ALL SELECT 'order_assignments', 'order_id', order_id FROM order_assignments
    UNION ALL SELECT 'delivery_delays', 'order_id', order_id FROM delivery_delays
    UNION ALL SELECT 'campaign_transactions', 'order_id', order_id FROM campaign_transactions
    UNION ALL SELECT 'customer_profiles', 'user_id', user_id FROM customer_profiles
    UNION ALL SELECT 'product_catalog', 'product_id', product_id FROM product_catalog
    UNION ALL SELECT 'merchant_master', 'merchant_id', merchant_id FROM merchant_master
    UNION ALL SELECT 'staff_master', 'staff_id', staff_id FROM staff_master
    UNION ALL SELECT 'campaign_master', 'campaign_id', campaign_id FROM campaign_master
), per_key AS (SELECT table_name, column_name, v, count(*) AS n FROM k WHERE v IS NOT NULL GROUP BY ALL),
pairs AS (SELECT DISTINCT table_name, column_name FROM k)
SELECT 'duplicate_keys' AS check_name, p.table_name, p.column_name, 'HIGH' AS severity,
       count(pk.v) FILTER (WHERE pk.n > 1) AS repeated_keys,
       CAST(coalesce(sum(pk.n - 1) FILTER (WHERE pk.n > 1), 0) AS BIGINT) AS affected_rows,
       coalesce(sum(pk.n - 1) FILTER (WHERE pk.n > 1), 0) = 0 AS passed
FROM pairs p LEFT JOIN per_key pk USING (table_name, column_name) GROUP BY p.table_name, p.column_name
