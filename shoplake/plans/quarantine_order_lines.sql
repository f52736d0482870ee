-- Order lines to reject, with every reason that applies.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY unnamed_0, order_id, product_id, product_name, price, quantity,
                                 source_file, loaded_at) AS copy,
           TRY_CAST(nullif(regexp_replace(quantity, '[^0-9]', '', 'g'), '') AS INTEGER) AS pieces
    FROM order_lines
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN copy > 1 THEN 'duplicate' END,
        CASE WHEN coalesce(price, 0) <= 0 THEN 'price' END,
        CASE WHEN coalesce(pieces, 0) = 0 THEN 'quantity' END,
        CASE WHEN NOT coalesce(regexp_full_match(product_id, 'PRODUCT[0-9]+')
             AND TRY_CAST(substr(product_id, 8) AS INTEGER) IN (SELECT product_id FROM dim_product), FALSE)
             THEN 'unknown_product' END,
        CASE WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order' END) AS reasons
    FROM numbered
)
SELECT unnamed_0, order_id, product_id, product_name, price, quantity, source_file, loaded_at, reasons
FROM judged WHERE reasons <> ''
