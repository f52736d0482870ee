-- Distinct quantity texts with their digits-only integer value.
SELECT quantity, TRY_CAST(nullif(regexp_replace(quantity, '[^0-9]', '', 'g'), '') AS INTEGER) AS quantity_value,
       count(*) AS line_count
FROM order_lines GROUP BY quantity
