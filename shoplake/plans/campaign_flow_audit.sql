-- Row counts at each stage campaign data passes through.
SELECT 'raw_transactions' AS stage, count(*) AS value FROM campaign_transactions
UNION ALL SELECT 'raw_with_campaign_digits', count(*) FILTER (WHERE regexp_matches(campaign_id, '[0-9]')) FROM campaign_transactions
UNION ALL SELECT 'master_campaigns', count(*) FROM campaign_master
UNION ALL SELECT 'current_campaigns', count(*) FROM dim_campaign WHERE is_current
UNION ALL SELECT 'unknown_campaigns', count(*) FROM dim_campaign WHERE is_current AND campaign_name = 'Unknown Campaign'
UNION ALL SELECT 'campaign_fact_rows', count(*) FROM fact_campaign_performance
UNION ALL SELECT 'campaign_fact_with_key', count(campaign_id) FROM fact_campaign_performance
UNION ALL SELECT 'orders_with_campaign', count(campaign_id) FROM fact_orders
UNION ALL SELECT 'campaign_fact_orders_in_fact', count(DISTINCT order_id) FROM fact_campaign_performance
          WHERE order_id IN (SELECT order_id FROM fact_orders)
