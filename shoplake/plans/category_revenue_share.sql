-- Net revenue per (job level, product type) and its share within the job level.
WITH g AS (SELECT job_level, product_type, sum(net_amount) AS revenue, count(*) AS orders
           FROM orders_with_dimensions GROUP BY job_level, product_type)
SELECT job_level, product_type, CAST(revenue AS DECIMAL(30,2)) AS revenue, orders,
       CASE WHEN sum(revenue) OVER (PARTITION BY job_level) <> 0
            THEN CAST(revenue AS DOUBLE) * 100 / CAST(sum(revenue) OVER (PARTITION BY job_level) AS DOUBLE) END AS share_pct
FROM g
