-- Orders that each warehouse had open, counted afresh for every day on which something changed.
WITH spans AS (
    SELECT min(warehouse) AS wh, min(CAST(loaded_at AS DATE)) AS since,
           min(CAST(loaded_at AS DATE)) FILTER (WHERE trim(lower(delivery_status)) IN ('delivered', 'returned')) AS until
    FROM operations GROUP BY order_id
), days AS (SELECT wh, since AS day FROM spans UNION SELECT wh, until FROM spans WHERE until IS NOT NULL)
SELECT d.wh AS warehouse, d.day, count(*) FILTER (WHERE since = d.day) AS opened_orders,
       count(*) FILTER (WHERE until = d.day) AS closed_orders,
       count(*) FILTER (WHERE since <= d.day AND (until IS NULL OR until > d.day)) AS open_orders
FROM days d JOIN spans s ON s.wh IS NOT DISTINCT FROM d.wh GROUP BY ALL
