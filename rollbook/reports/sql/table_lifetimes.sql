-- Each creation of a table with its drop and the alterations in between.
WITH creations AS (
    SELECT ddl_object, statement_started_at_utc AS created_at_utc, min(user_name) AS created_by,
        lead(statement_started_at_utc, 1, 'infinity')
            OVER (PARTITION BY ddl_object ORDER BY statement_started_at_utc) AS span_end
    FROM ddl_activity
    WHERE ddl_operation = 'CREATE TABLE' AND ddl_object <> 'N/A'
    GROUP BY ddl_object, statement_started_at_utc
), ended AS (
    SELECT *, (
        SELECT min(statement_started_at_utc) FROM ddl_activity d
        WHERE d.ddl_object = c.ddl_object AND ddl_operation = 'DROP TABLE'
            AND statement_started_at_utc > created_at_utc AND statement_started_at_utc <= span_end
    ) AS dropped_at_utc
    FROM creations c
)
SELECT ddl_object, created_at_utc, created_by, dropped_at_utc, (
    SELECT count(*) FROM ddl_activity d
    WHERE d.ddl_object = e.ddl_object AND ddl_operation = 'ALTER TABLE'
        AND statement_started_at_utc > created_at_utc
        AND statement_started_at_utc <= coalesce(dropped_at_utc, span_end)
) AS alter_count
FROM ended e
