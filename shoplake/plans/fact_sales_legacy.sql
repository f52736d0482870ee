-- Legacy sales fact: first line per dated order, -1 for unknown ids, three-day on-time rule.
WITH h AS (
    SELECT order_id, transaction_date, user_id FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY transaction_date,
               user_id ASC NULLS LAST, estimated_arrival ASC NULLS LAST) AS rn
        FROM order_headers WHERE transaction_date IS NOT NULL) WHERE rn = 1
), l AS (
    SELECT order_id, product_id, price, quantity FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY unnamed_0 ASC NULLS LAST,
               product_id ASC NULLS LAST, product_name ASC NULLS LAST, price ASC NULLS LAST,
               quantity ASC NULLS LAST, source_file ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
        FROM order_lines) WHERE rn = 1
), a AS (
    SELECT order_id, merchant_id, staff_id FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY unnamed_0 ASC NULLS LAST,
               merchant_id ASC NULLS LAST, staff_id ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
        FROM order_assignments) WHERE rn = 1
), d AS (
    SELECT order_id, delay_in_days FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY unnamed_0 ASC NULLS LAST,
               delay_in_days ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn FROM delivery_delays) WHERE rn = 1
), b AS (
    SELECT h.order_id, h.transaction_date, l.price,
           TRY_CAST(nullif(regexp_replace(l.quantity, '[^0-9]', '', 'g'), '') AS INTEGER) AS q,
           TRY_CAST(regexp_extract(h.user_id, '^USER([0-9]+)$', 1) AS INTEGER) AS cust_ref,
           TRY_CAST(regexp_extract(l.product_id, 'PRODUCT([0-9]+)', 1) AS INTEGER) AS prod_ref,
           TRY_CAST(regexp_extract(a.merchant_id, '^MERCHANT([0-9]+)$', 1) AS INTEGER) AS merch_ref,
           TRY_CAST(regexp_extract(a.staff_id, '^STAFF([0-9]+)$', 1) AS INTEGER) AS staff_ref,
           d.delay_in_days
    FROM h LEFT JOIN l USING (order_id) LEFT JOIN a USING (order_id) LEFT JOIN d USING (order_id)
)
SELECT b.order_id, b.transaction_date AS order_date,
       coalesce(dc.customer_id, -1) AS customer_key_id, coalesce(dp.product_id, -1) AS product_key_id,
       coalesce(dm.merchant_id, -1) AS merchant_key_id, coalesce(ds.staff_id, -1) AS staff_key_id,
       b.q AS quantity, b.price AS unit_price,
       coalesce(CAST(b.price * b.q AS DECIMAL(14,2)), CAST(0 AS DECIMAL(14,2))) AS total_amount,
       coalesce(CAST(b.price * b.q AS DECIMAL(14,2)), CAST(0 AS DECIMAL(14,2))) AS net_amount,
       b.delay_in_days <= 3 AS on_time
FROM b
LEFT JOIN (SELECT customer_id FROM dim_customer WHERE is_current) dc ON dc.customer_id = b.cust_ref
LEFT JOIN (SELECT product_id FROM dim_product WHERE is_current) dp ON dp.product_id = b.prod_ref
LEFT JOIN (SELECT merchant_id FROM dim_merchant WHERE is_current) dm ON dm.merchant_id = b.merch_ref
LEFT JOIN (SELECT staff_id FROM dim_staff WHERE is_current) ds ON ds.staff_id = b.staff_ref
