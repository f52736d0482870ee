-- Null counts of the checked order-fact columns; a dimension key is null exactly when its id is.
WITH c AS (
    SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_key, count(*) FILTER (WHERE product_id IS NULL) AS product_key,
           count(*) FILTER (WHERE merchant_id IS NULL) AS merchant_key, count(*) FILTER (WHERE staff_id IS NULL) AS staff_key,
           count(*) FILTER (WHERE campaign_id IS NULL) AS campaign_key,
           count(*) FILTER (WHERE order_date_key IS NULL) AS order_date_key,
           count(*) FILTER (WHERE estimated_arrival_key IS NULL) AS estimated_arrival_key,
           count(*) FILTER (WHERE quantity IS NULL) AS quantity, count(*) FILTER (WHERE net_amount IS NULL) AS net_amount,
           count(*) FILTER (WHERE delivery_status IS NULL) AS delivery_status
    FROM fact_orders
)
SELECT 'null_check' AS check_name, 'fact_orders' AS table_name, column_name,
       CASE WHEN column_name LIKE '%\_key' ESCAPE '\' THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
       CAST(affected_rows AS BIGINT) AS affected_rows, affected_rows = 0 AS passed
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE affected_rows)
