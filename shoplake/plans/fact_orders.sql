-- Order fact: one row per dated order, first rows of every order-level input,
-- line totals, delivery outcome and ids kept only when current in their dimension.
WITH h AS (
    SELECT order_id, transaction_date, user_id, estimated_arrival FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY transaction_date,
               user_id ASC NULLS LAST, estimated_arrival ASC NULLS LAST) AS rn
        FROM order_headers WHERE transaction_date IS NOT NULL) WHERE rn = 1
), l AS (
    SELECT order_id, sum(q) AS total_quantity, sum(price) AS price_sum,
           count(price) AS priced_lines, min(product_id) AS first_raw
    FROM (SELECT order_id, price, product_id,
                 TRY_CAST(nullif(regexp_replace(quantity, '[^0-9]', '', 'g'), '') AS INTEGER) AS q
          FROM order_lines)
    GROUP BY order_id
), a AS (
    SELECT order_id, merchant_id, staff_id FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY unnamed_0 ASC NULLS LAST,
               merchant_id ASC NULLS LAST, staff_id ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
        FROM order_assignments) WHERE rn = 1
), d AS (
    SELECT order_id, delay_in_days FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY unnamed_0 ASC NULLS LAST,
               delay_in_days ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
        FROM delivery_delays) WHERE rn = 1
), t AS (
    SELECT order_id, campaign_id, availed FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY unnamed_0 ASC NULLS LAST,
               transaction_date ASC NULLS LAST, campaign_id ASC NULLS LAST,
               estimated_arrival ASC NULLS LAST, availed ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
        FROM campaign_transactions WHERE order_id IS NOT NULL) WHERE rn = 1
), base AS (
    SELECT h.*, l.total_quantity, l.price_sum, l.priced_lines, l.first_raw,
           a.merchant_id AS raw_merchant, a.staff_id AS raw_staff, d.delay_in_days,
           t.campaign_id AS raw_campaign, t.availed AS raw_availed,
           CASE WHEN regexp_matches(h.estimated_arrival, '^[0-9]+days$')
                THEN h.transaction_date + TRY_CAST(regexp_extract(h.estimated_arrival, '^([0-9]+)days$', 1) AS INTEGER)
                WHEN regexp_matches(h.estimated_arrival, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(h.estimated_arrival AS DATE) END AS arrival,
           CAST(round(price_sum * 100) AS HUGEINT) AS price_cents,
           coalesce(d.delay_in_days, 0) AS dd
    FROM h LEFT JOIN l USING (order_id) LEFT JOIN a USING (order_id)
           LEFT JOIN d USING (order_id) LEFT JOIN t USING (order_id)
), refs AS (
    SELECT *,
        TRY_CAST(regexp_extract(user_id, '^USER([0-9]+)$', 1) AS INTEGER) AS cust_ref,
        TRY_CAST(regexp_extract(first_raw, 'PRODUCT([0-9]+)', 1) AS INTEGER) AS prod_ref,
        TRY_CAST(regexp_extract(raw_merchant, '^MERCHANT([0-9]+)$', 1) AS INTEGER) AS merch_ref,
        TRY_CAST(regexp_extract(raw_staff, '^STAFF([0-9]+)$', 1) AS INTEGER) AS staff_ref,
        TRY_CAST(regexp_extract(raw_campaign, '([0-9]+)', 1) AS INTEGER) AS camp_ref
    FROM base
)
SELECT r.order_id,
       dc.customer_id, dp.product_id, dm.merchant_id, ds.staff_id, dca.campaign_id,
       CASE WHEN r.transaction_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
            THEN CAST(strftime(r.transaction_date, '%Y%m%d') AS INTEGER) END AS order_date_key,
       CASE WHEN r.arrival BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
            THEN CAST(strftime(r.arrival, '%Y%m%d') AS INTEGER) END AS estimated_arrival_key,
       coalesce(TRY_CAST(r.total_quantity AS INTEGER), 1) AS quantity,
       CASE WHEN r.priced_lines > 0
            THEN CAST(CAST(sign(r.price_cents) * ((2 * abs(r.price_cents) + r.priced_lines) // (2 * r.priced_lines)) AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2))
            ELSE CAST(0 AS DECIMAL(12,2)) END AS unit_price,
       CASE WHEN r.total_quantity IS NULL OR r.price_sum IS NULL THEN CAST(0 AS DECIMAL(14,2))
            ELSE CAST(CAST(sign(r.price_cents) * ((2 * abs(r.price_cents * r.total_quantity) + r.priced_lines) // (2 * r.priced_lines)) AS DECIMAL(38,0)) / 100 AS DECIMAL(14,2)) END AS gross_amount,
       CAST(0 AS DECIMAL(14,2)) AS discount_amount,
       CASE WHEN r.total_quantity IS NULL OR r.price_sum IS NULL THEN CAST(0 AS DECIMAL(14,2))
            ELSE CAST(CAST(sign(r.price_cents) * ((2 * abs(r.price_cents * r.total_quantity) + r.priced_lines) // (2 * r.priced_lines)) AS DECIMAL(38,0)) / 100 AS DECIMAL(14,2)) END AS net_amount,
       r.raw_availed <> 0 AS availed,
       CASE WHEN r.dd = 0 THEN 'Delivered' WHEN r.dd > 0 THEN 'Delayed' ELSE 'Unknown' END AS delivery_status,
       'Standard' AS logistics_provider,
       CAST(24 + 24 * r.dd AS INTEGER) AS processing_time_hours,
       (24 + 24 * r.dd) <= 48 AND r.dd = 0 AS on_time_delivery,
       {AS_OF} AS updated_at
FROM refs r
LEFT JOIN (SELECT customer_id FROM dim_customer WHERE is_current) dc ON dc.customer_id = r.cust_ref
LEFT JOIN (SELECT product_id FROM dim_product WHERE is_current) dp ON dp.product_id = r.prod_ref
LEFT JOIN (SELECT merchant_id FROM dim_merchant WHERE is_current) dm ON dm.merchant_id = r.merch_ref
LEFT JOIN (SELECT staff_id FROM dim_staff WHERE is_current) ds ON ds.staff_id = r.staff_ref
LEFT JOIN (SELECT campaign_id FROM dim_campaign WHERE is_current) dca ON dca.campaign_id = r.camp_ref
