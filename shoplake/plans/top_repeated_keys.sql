-- The ten most frequent values of each join-key column.
WITH k AS (
    SELECT 'order_lines' AS table_name, 'product_id' AS column_name, product_id AS v FROM order_lines
    UNION ALL SELECT 'order_lines', 'order_id', order_id FROM order_lines
    UNION ALL SELECT 'order_assignments', 'merchant_id', merchant_id FROM order_assignments
    UNION ALL SELECT 'order_assignments', 'order_id', order_id FROM order_assignments
    UNION ALL SELECT 'campaign_transactions', 'campaign_id', campaign_id FROM campaign_transactions
    UNION ALL SELECT 'campaign_transactions', 'order_id', order_id FROM campaign_transactions
    UNION ALL SELECT 'delivery_delays', 'order_id', order_id FROM delivery_delays
), c AS (SELECT table_name, column_name, v, count(*) AS row_count FROM k WHERE v IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, v) AS rank,
             sum(row_count) OVER (PARTITION BY table_name, column_name) AS total FROM c)
SELECT table_name, column_name, CAST(rank AS INTEGER) AS rank, v AS key_value, row_count, row_count / total AS share
FROM r WHERE rank <= 10
