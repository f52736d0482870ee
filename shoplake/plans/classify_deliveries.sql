-- Delivery outcome per order from its first delay row.
WITH d AS (
    SELECT order_id, delay_in_days FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY unnamed_0 ASC NULLS LAST,
               delay_in_days ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn FROM delivery_delays) WHERE rn = 1
), o AS (SELECT DISTINCT order_id FROM order_headers)
SELECT o.order_id, CAST(coalesce(d.delay_in_days, 0) AS INTEGER) AS delay_days,
       CASE WHEN coalesce(d.delay_in_days, 0) = 0 THEN 'Delivered'
            WHEN coalesce(d.delay_in_days, 0) > 0 THEN 'Delayed' ELSE 'Unknown' END AS delivery_status,
       CAST(24 + 24 * coalesce(d.delay_in_days, 0) AS INTEGER) AS processing_time_hours,
       coalesce(d.delay_in_days, 0) = 0 AS on_time_delivery, 'Standard' AS logistics_provider
FROM o LEFT JOIN d USING (order_id)
