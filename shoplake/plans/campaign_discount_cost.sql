-- Listed discount of each campaign applied to the revenue of orders that used it.
WITH listed AS (
    SELECT TRY_CAST(regexp_extract(campaign_id, '[0-9]+') AS INTEGER) AS id,
           TRY_CAST(nullif(regexp_extract(discount, '[0-9]+(\.[0-9]+)?'), '') AS DECIMAL(18,2)) AS pct
    FROM campaign_master
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY campaign_id, discount NULLS LAST) = 1
), used AS (
    SELECT campaign_id, count(*) AS orders, sum(gross_amount) AS gross FROM fact_orders
    WHERE availed AND campaign_id IS NOT NULL GROUP BY campaign_id
), priced AS (
    SELECT *, CASE WHEN pct <= 100 THEN pct END AS p,
           CAST((CAST(gross * 100 AS HUGEINT) * CAST(CASE WHEN pct <= 100 THEN pct END * 100 AS HUGEINT) + 5000) // 10000
                AS DECIMAL(38,0)) / 100 AS cost
    FROM used LEFT JOIN listed ON id = campaign_id
)
SELECT campaign_id, p AS discount_pct, orders AS availed_orders, gross AS gross_revenue,
       CAST(cost AS DECIMAL(24,2)) AS discount_cost, CAST(gross - coalesce(cost, 0) AS DECIMAL(24,2)) AS revenue_after_discount
FROM priced
