-- One catalog row per strict product id, smallest raw id text first.
SELECT product_id_int, product_id, product_name, product_type, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id_int ORDER BY product_id ASC NULLS LAST,
           product_name ASC NULLS LAST, product_type ASC NULLS LAST, price ASC NULLS LAST,
           unnamed_0 ASC NULLS LAST) AS rn
    FROM (SELECT *, TRY_CAST(regexp_extract(product_id, '^PRODUCT([0-9]+)$', 1) AS INTEGER) AS product_id_int
          FROM product_catalog WHERE regexp_matches(product_id, '^PRODUCT[0-9]+$'))
    WHERE product_id_int IS NOT NULL) WHERE rn = 1
