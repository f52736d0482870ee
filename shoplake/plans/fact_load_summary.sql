-- One-row summary of the order fact.
SELECT count(*) AS total_rows, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT order_date_key) AS distinct_dates, count(DISTINCT customer_id) AS distinct_customers,
       count(DISTINCT merchant_id) AS distinct_merchants, count(*) FILTER (WHERE on_time_delivery) AS on_time_orders,
       CAST(round(CAST(100 * count(*) FILTER (WHERE on_time_delivery) AS DECIMAL(38,10)) / nullif(count(*), 0), 2) AS DECIMAL(7,2)) AS on_time_pct,
       min(updated_at) AS oldest_update, max(updated_at) AS newest_update
FROM fact_orders
