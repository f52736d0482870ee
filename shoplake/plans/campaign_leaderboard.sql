-- The campaign effectiveness table, ranked; its revenue is divided by the offers that belong to a known order.
WITH known AS (
    SELECT campaign_name, count(*) AS offers
    FROM fact_campaign_performance SEMI JOIN fact_orders USING (order_id) JOIN dim_campaign USING (campaign_id)
    WHERE is_current GROUP BY campaign_name
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_revenue IS NOT NULL, total_revenue DESC, campaign_name)::INTEGER AS place
    FROM campaign_effectiveness LEFT JOIN known USING (campaign_name)
)
SELECT place AS rank, campaign_name, total_orders, total_revenue,
       round((total_revenue / offers)::DECIMAL(38,10), 2)::DECIMAL(18,2) AS avg_order_value, avail_rate
FROM ranked WHERE place <= 10
