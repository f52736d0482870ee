-- Days whose order count is far from the mean of the 28 calendar days before.
WITH w AS (
    SELECT full_date, daily_orders,
           count(daily_orders) OVER t AS n,
           avg(CAST(daily_orders AS DOUBLE)) OVER t AS m,
           stddev_samp(CAST(daily_orders AS DOUBLE)) OVER t AS s
    FROM daily_sales
    WINDOW t AS (ORDER BY full_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT full_date, daily_orders, CASE WHEN n >= 2 THEN m END AS trailing_mean,
       CASE WHEN n >= 2 THEN s END AS trailing_std,
       CASE WHEN n >= 2 AND s IS NOT NULL AND s <> 0 THEN (daily_orders - m) / s END AS z_score,
       coalesce(abs(CASE WHEN n >= 2 AND s IS NOT NULL AND s <> 0 THEN (daily_orders - m) / s END) > 3, FALSE) AS is_anomaly
FROM w
