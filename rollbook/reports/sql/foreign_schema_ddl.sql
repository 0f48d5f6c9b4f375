-- Users' DDL in guarded schemas to which they may not write.
SELECT user_name, schema_name, count(*) AS ddl_count,
    min(statement_started_at_utc) AS first_at_utc, max(statement_started_at_utc) AS last_at_utc
FROM $ddl_by_schema d
ANTI JOIN $access_matrix a
    ON grantee = user_name AND a.schema_name = d.schema_name AND access_level = 'all'
WHERE user_name IN $user_names
    AND (schema_name = 'public' OR schema_name IN (SELECT schema_name FROM role_base))
GROUP BY ALL
