-- Campaign dimension: campaigns named in transactions, matched to the list on the raw id.
WITH seen AS (
    SELECT t.campaign_id AS raw_id,
           TRY_CAST(regexp_extract(t.campaign_id, '([0-9]+)', 1) AS INTEGER) AS cid,
           m.campaign_name AS master_name
    FROM campaign_transactions t LEFT JOIN campaign_master m ON t.campaign_id = m.campaign_id
    WHERE regexp_matches(t.campaign_id, '[0-9]')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY raw_id, master_name ASC NULLS LAST) AS rn
    FROM seen WHERE cid IS NOT NULL
)
SELECT CAST(cid AS BIGINT) AS campaign_key, cid AS campaign_id, coalesce(master_name, 'Unknown Campaign') AS campaign_name,
       'Marketing' AS campaign_type, CAST(NULL AS VARCHAR) AS campaign_description,
       CAST(NULL AS VARCHAR) AS discount,
       {AS_OF} AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date, TRUE AS is_current,
       {AS_OF} AS created_at, {AS_OF} AS updated_at
FROM ranked WHERE rn = 1
