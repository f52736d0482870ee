-- Month-over-month change against the previous calendar month.
WITH m AS (SELECT date_trunc('month', full_date)::DATE AS month, sum(daily_revenue) AS revenue
           FROM daily_sales GROUP BY 1)
SELECT m.month, CAST(m.revenue AS DECIMAL(30,2)) AS revenue, CAST(p.revenue AS DECIMAL(30,2)) AS previous_revenue,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0
            THEN (CAST(m.revenue AS DOUBLE) - CAST(p.revenue AS DOUBLE)) / CAST(p.revenue AS DOUBLE) END AS growth
FROM m LEFT JOIN m p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE
