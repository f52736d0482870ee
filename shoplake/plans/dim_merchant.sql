-- Merchant dimension: merchants named on orders, named from the merchant list.
WITH seen AS (
    SELECT a.merchant_id AS raw_id,
           TRY_CAST(regexp_extract(a.merchant_id, '^MERCHANT([0-9]+)$', 1) AS INTEGER) AS mid,
           coalesce(m.name, 'Unknown Merchant') AS merchant_name
    FROM order_assignments a LEFT JOIN merchant_master m ON a.merchant_id = m.merchant_id
    WHERE regexp_matches(a.merchant_id, '^MERCHANT[0-9]+$')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY raw_id, merchant_name) AS rn
    FROM seen WHERE mid IS NOT NULL
)
SELECT CAST(mid AS BIGINT) AS merchant_key, mid AS merchant_id, merchant_name,
       {AS_OF} AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date, TRUE AS is_current,
       {AS_OF} AS created_at, {AS_OF} AS updated_at
FROM ranked WHERE rn = 1
