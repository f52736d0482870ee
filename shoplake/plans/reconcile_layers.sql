-- Counts and amounts compared between staging, the order fact and the daily mart.
WITH v AS (
    SELECT 'orders' AS comparison,
           CAST((SELECT count(DISTINCT order_id) FROM order_headers WHERE transaction_date IS NOT NULL) AS DECIMAL(38,2)) AS s,
           CAST((SELECT count(*) FROM fact_orders) AS DECIMAL(38,2)) AS t
    UNION ALL SELECT 'dated_orders', (SELECT count(*) FROM fact_orders WHERE order_date_key IS NOT NULL),
           (SELECT coalesce(sum(daily_orders), 0) FROM daily_sales)
    UNION ALL SELECT 'revenue', (SELECT coalesce(sum(net_amount), 0) FROM fact_orders WHERE order_date_key IS NOT NULL),
           (SELECT coalesce(sum(daily_revenue), 0) FROM daily_sales)
    UNION ALL SELECT 'quantity', (SELECT coalesce(sum(quantity), 0) FROM fact_orders WHERE order_date_key IS NOT NULL),
           (SELECT coalesce(sum(daily_quantity_sold), 0) FROM daily_sales)
    UNION ALL SELECT 'campaign_rows', (SELECT count(order_id) FROM campaign_transactions),
           (SELECT count(*) FROM fact_campaign_performance)
)
SELECT comparison, CAST(s AS DECIMAL(38,2)) AS source_value, CAST(t AS DECIMAL(38,2)) AS target_value,
       CAST(s - t AS DECIMAL(38,2)) AS difference, s = t AS matched
FROM v
