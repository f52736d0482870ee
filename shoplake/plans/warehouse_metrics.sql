-- Operational counts and revenue of one warehouse load.
SELECT (SELECT count(*) FROM dim_customer) AS total_customers,
       (SELECT count(*) FROM dim_customer WHERE is_current) AS active_customers,
       (SELECT count(*) FROM dim_product) AS total_products,
       (SELECT count(*) FROM dim_merchant) AS total_merchants,
       (SELECT count(*) FROM fact_orders) AS total_orders,
       (SELECT CAST(coalesce(sum(net_amount), 0) AS DECIMAL(30,2)) FROM fact_orders) AS total_revenue,
       (SELECT count(*) FROM fact_orders WHERE order_date_key = CAST(strftime({REPORT_DAY}, '%Y%m%d') AS INTEGER)) AS orders_on_day
