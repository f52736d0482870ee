-- Product dimension: one catalog row per strict product id, smallest raw id first.
WITH keyed AS (
    SELECT *, TRY_CAST(regexp_extract(product_id, '^PRODUCT([0-9]+)$', 1) AS INTEGER) AS pid
    FROM product_catalog WHERE regexp_matches(product_id, '^PRODUCT[0-9]+$')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY product_id ASC NULLS LAST,
           product_name ASC NULLS LAST, product_type ASC NULLS LAST, price ASC NULLS LAST,
           unnamed_0 ASC NULLS LAST) AS rn
    FROM keyed WHERE pid IS NOT NULL
)
SELECT CAST(pid AS BIGINT) AS product_key, pid AS product_id, product_name, product_type, CAST(price AS DECIMAL(12,2)) AS price,
       {AS_OF} AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date, TRUE AS is_current,
       {AS_OF} AS created_at, {AS_OF} AS updated_at
FROM ranked WHERE rn = 1
