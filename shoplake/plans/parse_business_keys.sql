-- Every distinct raw id per entity with its strict and embedded integer ids.
WITH raw AS (
    SELECT 'user' AS entity, user_id AS raw_id, 'USER' AS prefix FROM order_headers
    UNION ALL SELECT 'product', product_id, 'PRODUCT' FROM order_lines
    UNION ALL SELECT 'merchant', merchant_id, 'MERCHANT' FROM order_assignments
    UNION ALL SELECT 'staff', staff_id, 'STAFF' FROM order_assignments
    UNION ALL SELECT 'campaign', campaign_id, NULL FROM campaign_transactions
)
SELECT entity, raw_id,
       CASE WHEN entity = 'campaign' THEN TRY_CAST(regexp_extract(raw_id, '([0-9]+)', 1) AS INTEGER)
            ELSE TRY_CAST(regexp_extract(raw_id, '^' || any_value(prefix) || '([0-9]+)$', 1) AS INTEGER) END AS strict_id,
       CASE WHEN entity = 'campaign' THEN TRY_CAST(regexp_extract(raw_id, '([0-9]+)', 1) AS INTEGER)
            ELSE TRY_CAST(regexp_extract(raw_id, any_value(prefix) || '([0-9]+)', 1) AS INTEGER) END AS embedded_id,
       count(*) AS occurrences
FROM raw WHERE raw_id IS NOT NULL GROUP BY entity, raw_id
