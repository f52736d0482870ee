-- One product per order: smallest raw id as text, and the smallest embedded id as a number.
SELECT order_id, min(product_id) AS first_raw_product,
       TRY_CAST(regexp_extract(min(product_id), 'PRODUCT([0-9]+)', 1) AS INTEGER) AS product_id,
       min(TRY_CAST(regexp_extract(product_id, 'PRODUCT([0-9]+)', 1) AS INTEGER)) AS numeric_min_product
FROM order_lines GROUP BY order_id
