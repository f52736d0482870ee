-- Customers by lifetime revenue with cumulative share; the one crossing 80% is included.
WITH r AS (
    SELECT customer_id, lifetime_revenue,
           row_number() OVER (ORDER BY lifetime_revenue DESC, customer_id) AS rank,
           sum(lifetime_revenue) OVER (ORDER BY lifetime_revenue DESC, customer_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
           sum(lifetime_revenue) OVER () AS total
    FROM customer_value_frequency
)
SELECT customer_id, rank, lifetime_revenue, CAST(cumulative_revenue AS DECIMAL(30,2)) AS cumulative_revenue,
       CASE WHEN total <> 0 THEN CAST(cumulative_revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total <> 0 THEN (cumulative_revenue - lifetime_revenue) * 5 < total * 4 ELSE TRUE END AS in_top_80
FROM r
