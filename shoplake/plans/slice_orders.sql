-- Orders of the 30 days up to the report day.
SELECT order_id, order_date, campaign_name, job_level, net_amount FROM orders_with_dimensions
WHERE order_date BETWEEN ({REPORT_DAY} - INTERVAL 29 DAY)::DATE AND {REPORT_DAY}
