-- Each member's share of the DDL work in the team's schema.
WITH done AS (
    SELECT team_name, member_name, count(d.user_name) AS ddl_count,
        max(statement_started_at_utc) AS last_ddl_at_utc
    FROM $team_members
    JOIN role_base team ON team.role_name = team_name
    LEFT JOIN $ddl_by_schema d ON d.user_name = member_name AND d.schema_name = team.schema_name
    GROUP BY ALL
)
SELECT *, ddl_count / nullif(sum(ddl_count) OVER (PARTITION BY team_name), 0) AS ddl_share FROM done
