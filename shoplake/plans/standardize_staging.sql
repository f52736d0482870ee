-- Distinct campaign transactions after null tokens become null.
SELECT DISTINCT transaction_date,
       CASE WHEN campaign_id IN ('NULL', 'N/A', '') THEN NULL ELSE campaign_id END AS campaign_id,
       CASE WHEN order_id IN ('NULL', 'N/A', '') THEN NULL ELSE order_id END AS order_id,
       CASE WHEN estimated_arrival IN ('NULL', 'N/A', '') THEN NULL ELSE estimated_arrival END AS estimated_arrival,
       availed
FROM campaign_transactions
