-- Checks grouped by severity; the run fails only when a critical check fails.
WITH checks AS (
    SELECT check_name, table_name, column_name, severity, affected_rows, passed FROM check_min_rows
    UNION ALL SELECT * FROM check_nulls
    UNION ALL SELECT check_name, table_name, column_name, severity, affected_rows, passed FROM check_duplicate_keys
    UNION ALL SELECT * FROM check_foreign_keys
    UNION ALL SELECT * FROM check_business_rules
), levels AS (SELECT unnest(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW']) AS severity),
per AS (SELECT severity, count(*) AS checks, count(*) FILTER (WHERE NOT passed) AS failed_checks,
               sum(CASE WHEN NOT passed THEN affected_rows ELSE 0 END) AS affected_rows FROM checks GROUP BY severity)
SELECT l.severity, CAST(coalesce(p.checks, 0) AS BIGINT) AS checks, CAST(coalesce(p.failed_checks, 0) AS BIGINT) AS failed_checks,
       CAST(coalesce(p.affected_rows, 0) AS BIGINT) AS affected_rows,
       (SELECT count(*) FROM checks WHERE severity = 'CRITICAL' AND NOT passed) = 0 AS run_passed
FROM levels l LEFT JOIN per p USING (severity)
