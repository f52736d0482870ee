-- One row per line of a dated order, product kept only if current.
WITH h AS (SELECT order_id, min(transaction_date) AS d FROM order_headers
           WHERE transaction_date IS NOT NULL GROUP BY order_id)
SELECT l.order_id, l.unnamed_0 AS line_ordinal, p.product_id,
       TRY_CAST(nullif(regexp_replace(l.quantity, '[^0-9]', '', 'g'), '') AS INTEGER) AS quantity,
       l.price,
       CAST(l.price * TRY_CAST(nullif(regexp_replace(l.quantity, '[^0-9]', '', 'g'), '') AS INTEGER) AS DECIMAL(14,2)) AS line_total,
       CASE WHEN h.d BETWEEN DATE '2020-01-01' AND DATE '2025-12-31' THEN CAST(strftime(h.d, '%Y%m%d') AS INTEGER) END AS order_date_key
FROM order_lines l JOIN h USING (order_id)
LEFT JOIN (SELECT product_id FROM dim_product WHERE is_current) p
       ON p.product_id = TRY_CAST(regexp_extract(l.product_id, 'PRODUCT([0-9]+)', 1) AS INTEGER)
