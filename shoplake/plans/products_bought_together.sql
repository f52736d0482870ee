-- Pairs of products in the same order: how often, confidence both ways, lift.
WITH baskets AS (
    SELECT DISTINCT order_id, TRY_CAST(regexp_extract(product_id, '^PRODUCT([0-9]+)$', 1) AS INTEGER) AS product
    FROM order_lines WHERE regexp_full_match(product_id, 'PRODUCT[0-9]+')
), b AS (SELECT * FROM baskets WHERE product IS NOT NULL AND order_id IS NOT NULL),
sizes AS (SELECT product, count(*) AS n FROM b GROUP BY product)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders_together,
       any_value(sx.n) AS orders_a, any_value(sy.n) AS orders_b,
       count(*) / any_value(sx.n) AS confidence_ab, count(*) / any_value(sy.n) AS confidence_ba,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(sx.n)::DOUBLE * any_value(sy.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product < y.product
JOIN sizes sx ON sx.product = x.product JOIN sizes sy ON sy.product = y.product
GROUP BY x.product, y.product
