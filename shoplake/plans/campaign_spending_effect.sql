-- What customers ordered in the 30 days before and after their first offer of each campaign.
WITH dated AS (
    SELECT *, strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE AS day FROM fact_orders
    WHERE order_date_key IS NOT NULL AND customer_id IS NOT NULL
), offers AS (
    SELECT customer_id, campaign_id, day AS offered, availed FROM dated
    WHERE campaign_id IS NOT NULL AND availed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_id ORDER BY day, order_id) = 1
), around AS (
    SELECT o.*, d.net_amount, d.day - offered AS gap
    FROM offers o JOIN dated d ON d.customer_id = o.customer_id AND abs(d.day - offered) <= 30
)
SELECT campaign_id, availed AS used, count(DISTINCT customer_id) AS customer_count,
       count(*) FILTER (WHERE gap < 0) AS orders_before,
       CAST(coalesce(sum(net_amount) FILTER (WHERE gap < 0), 0) AS DECIMAL(24,2)) AS revenue_before,
       count(*) FILTER (WHERE gap > 0) AS orders_after,
       CAST(coalesce(sum(net_amount) FILTER (WHERE gap > 0), 0) AS DECIMAL(24,2)) AS revenue_after
FROM around GROUP BY campaign_id, availed
