-- On-time, late and processing figures per merchant name and overall.
SELECT CAST(merchant_name AS VARCHAR) AS by_value, FALSE AS is_total, count(*) AS orders,
       count(*) FILTER (WHERE on_time_delivery) / count(*) AS on_time_rate,
       count(*) FILTER (WHERE delivery_status = 'Delayed') / count(*) AS late_rate,
       avg(processing_time_hours) AS avg_processing_hours
FROM orders_with_dimensions GROUP BY merchant_name
UNION ALL
SELECT NULL, TRUE, count(*), count(*) FILTER (WHERE on_time_delivery) / count(*),
       count(*) FILTER (WHERE delivery_status = 'Delayed') / count(*), avg(processing_time_hours)
FROM orders_with_dimensions
