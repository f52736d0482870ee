-- Running net revenue within each calendar month.
SELECT full_date, daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY year(full_date), month(full_date) ORDER BY full_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2)) AS revenue_mtd
FROM daily_sales
