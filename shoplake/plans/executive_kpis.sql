-- Headline numbers over the wide order view.
SELECT CAST(sum(net_amount) AS DECIMAL(30,2)) AS total_revenue, count(order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT CASE WHEN order_date >= {NEW_SINCE} THEN customer_id END) AS new_customers,
       avg(CAST(net_amount AS DOUBLE)) AS avg_order_value,
       count(*) FILTER (WHERE on_time_delivery) / nullif(count(order_id), 0) AS on_time_rate,
       CAST(sum(net_amount) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS lifetime_value
FROM orders_with_dimensions
