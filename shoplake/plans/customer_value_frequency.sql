-- Lifetime net revenue and orders per customer.
SELECT customer_id, max(customer_name) AS customer_name, CAST(sum(net_amount) AS DECIMAL(24,2)) AS lifetime_revenue,
       count(DISTINCT order_id) AS order_count, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM orders_with_dimensions WHERE customer_id IS NOT NULL GROUP BY customer_id
