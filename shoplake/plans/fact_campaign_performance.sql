-- Campaign fact: one row per transaction naming an order, repeats kept; the numbering is free.
SELECT row_number() OVER () AS campaign_perf_key,
       t.order_id, dc.campaign_id,
       CASE WHEN t.transaction_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
            THEN CAST(strftime(t.transaction_date, '%Y%m%d') AS INTEGER) END AS transaction_date_key,
       coalesce(t.availed = 1, FALSE) AS availed,
       CASE WHEN regexp_matches(t.estimated_arrival, '^[0-9]+days$')
            THEN t.transaction_date + TRY_CAST(regexp_extract(t.estimated_arrival, '^([0-9]+)days$', 1) AS INTEGER)
            WHEN regexp_matches(t.estimated_arrival, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(t.estimated_arrival AS DATE) END AS estimated_arrival,
       coalesce(t.availed = 1, FALSE) AS conversion_flag,
       {AS_OF} AS created_at
FROM campaign_transactions t
LEFT JOIN (SELECT campaign_id FROM dim_campaign WHERE is_current) dc
       ON dc.campaign_id = TRY_CAST(regexp_extract(t.campaign_id, '([0-9]+)', 1) AS INTEGER)
WHERE t.order_id IS NOT NULL
