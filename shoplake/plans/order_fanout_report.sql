-- Dated orders with more than one source row per order-level input, and the surplus rows.
WITH h AS (SELECT order_id, count(*) AS n FROM order_headers WHERE transaction_date IS NOT NULL GROUP BY order_id),
c AS (
    SELECT 'order_headers' AS source_table, order_id, n FROM h
    UNION ALL SELECT 'order_assignments', a.order_id, count(*) FROM order_assignments a JOIN h USING (order_id) GROUP BY a.order_id
    UNION ALL SELECT 'delivery_delays', d.order_id, count(*) FROM delivery_delays d JOIN h USING (order_id) GROUP BY d.order_id
    UNION ALL SELECT 'campaign_transactions', t.order_id, count(*) FROM campaign_transactions t JOIN h USING (order_id)
              WHERE t.order_id IS NOT NULL GROUP BY t.order_id
)
SELECT source_table, count(*) FILTER (WHERE n > 1) AS orders_repeated,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows
FROM c GROUP BY source_table
