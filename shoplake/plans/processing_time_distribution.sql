-- Histogram of processing hours with exact quartiles.
WITH s AS (SELECT count(*) AS n, quantile_cont(processing_time_hours, 0.25) AS q1,
                  quantile_cont(processing_time_hours, 0.5) AS median,
                  quantile_cont(processing_time_hours, 0.75) AS q3, max(processing_time_hours) AS max_hours
           FROM fact_orders)
SELECT processing_time_hours, count(*) AS orders, count(*) / any_value(s.n) AS share,
       any_value(s.q1) AS q1, any_value(s.median) AS median, any_value(s.q3) AS q3, any_value(s.max_hours) AS max_hours
FROM fact_orders, s GROUP BY processing_time_hours
