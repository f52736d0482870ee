-- Customer dimension: full outer joins of profiles, jobs and cards on the raw id,
-- one row per strict customer id, first by (profile id, job id, card id, name, title, level).
WITH pj AS (
    SELECT p.user_id AS p_uid, j.user_id AS j_uid, p.name AS p_name, j.name AS j_name,
           j.job_title, j.job_level
    FROM customer_profiles p FULL OUTER JOIN customer_jobs j ON p.user_id = j.user_id
), pjc AS (
    SELECT pj.*, c.user_id AS c_uid, c.name AS c_name
    FROM pj FULL OUTER JOIN customer_cards c ON coalesce(pj.p_uid, pj.j_uid) = c.user_id
), joined AS (
    SELECT coalesce(p_uid, j_uid, c_uid) AS raw_id, p_uid, j_uid, c_uid,
           coalesce(p_name, c_name, j_name) AS name,
           coalesce(job_title, '') AS job_title, coalesce(job_level, '') AS job_level
    FROM pjc
), keyed AS (
    SELECT *, TRY_CAST(regexp_extract(raw_id, '^USER([0-9]+)$', 1) AS INTEGER) AS customer_id
    FROM joined WHERE regexp_matches(raw_id, '^USER[0-9]+$')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY p_uid ASC NULLS LAST,
           j_uid ASC NULLS LAST, c_uid ASC NULLS LAST, name ASC NULLS LAST, job_title, job_level) AS rn
    FROM keyed WHERE customer_id IS NOT NULL
)
SELECT CAST(customer_id AS BIGINT) AS customer_key, customer_id, name, job_title, job_level,
       {AS_OF} AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date, TRUE AS is_current,
       {AS_OF} AS created_at, {AS_OF} AS updated_at
FROM ranked WHERE rn = 1
