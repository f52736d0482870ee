-- Total and current rows per dimension, first and last calendar day.
SELECT 'customer' AS dimension, count(*) AS total_rows, count(*) FILTER (WHERE is_current) AS current_rows,
       CAST(NULL AS DATE) AS first_day, CAST(NULL AS DATE) AS last_day FROM dim_customer
UNION ALL SELECT 'product', count(*), count(*) FILTER (WHERE is_current), NULL, NULL FROM dim_product
UNION ALL SELECT 'merchant', count(*), count(*) FILTER (WHERE is_current), NULL, NULL FROM dim_merchant
UNION ALL SELECT 'staff', count(*), count(*) FILTER (WHERE is_current), NULL, NULL FROM dim_staff
UNION ALL SELECT 'campaign', count(*), count(*) FILTER (WHERE is_current), NULL, NULL FROM dim_campaign
UNION ALL SELECT 'date', count(*), count(*), min(full_date), max(full_date) FROM dim_date
