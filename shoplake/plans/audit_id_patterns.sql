-- Raw campaign ids of both sources, whether they match the pattern and whether the list knows them.
WITH ids AS (
    SELECT 'transactions' AS source, campaign_id AS raw_id, count(*) AS rows FROM campaign_transactions
    WHERE campaign_id IS NOT NULL GROUP BY campaign_id
    UNION ALL
    SELECT 'master', campaign_id, count(*) FROM campaign_master WHERE campaign_id IS NOT NULL GROUP BY campaign_id
)
SELECT source, raw_id, regexp_matches(raw_id, '^CAMPAIGN[0-9]+$') AS matches_pattern,
       TRY_CAST(regexp_extract(raw_id, '([0-9]+)', 1) AS INTEGER) AS extracted,
       raw_id IN (SELECT campaign_id FROM campaign_master WHERE campaign_id IS NOT NULL) AS in_master, rows
FROM ids
