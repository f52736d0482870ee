-- Yearly sales per job level held on the order day, and orders that today's levels would misplace.
WITH snaps AS (
    SELECT TRY_CAST(substr(user_id, 5) AS INTEGER) AS cid, snapshot_date, job_level FROM customer_snapshots
    WHERE regexp_full_match(user_id, 'USER[0-9]+') AND TRY_CAST(substr(user_id, 5) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cid, snapshot_date ORDER BY user_id, name NULLS LAST,
                               job_title NULLS LAST, job_level NULLS LAST) = 1
), newest AS (
    SELECT cid, job_level FROM snaps QUALIFY row_number() OVER (PARTITION BY cid ORDER BY snapshot_date DESC) = 1
), dated AS (
    SELECT customer_id, net_amount, strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE AS day
    FROM fact_orders WHERE order_date_key IS NOT NULL AND customer_id IS NOT NULL
)
SELECT year(d.day) AS order_year, s.job_level, count(DISTINCT d.customer_id) AS customer_count, count(*) AS total_orders,
       sum(d.net_amount) AS total_revenue,
       count(*) FILTER (WHERE s.cid IS NOT NULL AND s.job_level IS DISTINCT FROM n.job_level) AS reclassified_orders
FROM dated d ASOF LEFT JOIN snaps s ON d.customer_id = s.cid AND d.day >= s.snapshot_date
LEFT JOIN newest n ON n.cid = d.customer_id
GROUP BY ALL
