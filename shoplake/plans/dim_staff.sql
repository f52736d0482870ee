-- Staff dimension: one staff-list row per strict staff id.
WITH keyed AS (
    SELECT *, TRY_CAST(regexp_extract(staff_id, '^STAFF([0-9]+)$', 1) AS INTEGER) AS sid
    FROM staff_master WHERE regexp_matches(staff_id, '^STAFF[0-9]+$')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sid ORDER BY staff_id ASC NULLS LAST,
           name ASC NULLS LAST, unnamed_0 ASC NULLS LAST) AS rn
    FROM keyed WHERE sid IS NOT NULL
)
SELECT CAST(sid AS BIGINT) AS staff_key, sid AS staff_id, name AS staff_name, CAST(NULL AS VARCHAR) AS role,
       {AS_OF} AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date, TRUE AS is_current,
       {AS_OF} AS created_at, {AS_OF} AS updated_at
FROM ranked WHERE rn = 1
