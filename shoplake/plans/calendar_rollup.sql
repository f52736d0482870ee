-- Net revenue and orders at every calendar level.
SELECT CASE grouping(order_year, order_quarter, order_month, order_date)
            WHEN 15 THEN 'total' WHEN 7 THEN 'year' WHEN 3 THEN 'quarter' WHEN 1 THEN 'month' ELSE 'day' END AS level,
       order_year AS year, order_quarter AS quarter, order_month AS month, order_date,
       CAST(sum(net_amount) AS DECIMAL(30,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM orders_with_dimensions WHERE order_date IS NOT NULL
GROUP BY ROLLUP (order_year, order_quarter, order_month, order_date)
