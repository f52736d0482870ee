-- Gross sales per order day since a start day, found by date key without the calendar.
SELECT strptime(order_date_key::VARCHAR, '%Y%m%d')::DATE AS full_date,
       order_date_key // 10000 AS year, order_date_key // 100 % 100 AS month,
       count(*) AS daily_orders, count(DISTINCT customer_id) AS daily_customers, sum(gross_amount)::DECIMAL(24,2) AS daily_revenue,
       round((sum(gross_amount) / count(*))::DECIMAL(38,10), 2)::DECIMAL(18,2) AS avg_order_value,
       sum(quantity)::BIGINT AS daily_quantity_sold
FROM fact_orders
WHERE order_date_key >= strftime({SINCE}, '%Y%m%d')::INT
GROUP BY order_date_key
