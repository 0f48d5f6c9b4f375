-- Each way in which outsiders can read a relation in a private or team schema.
WITH RECURSIVE held AS MATERIALIZED $reaches,
relations AS (FROM catalog_object WHERE kind_code IN ('r', 'v', 'm', 'f')),
by_hand AS (
    SELECT object_id, privilege, if(grantee_name = 'PUBLIC', 'public', grantee_name) AS grantee
    FROM object_grant
), supervised AS (
    SELECT schema_name, role_name AS owner_name FROM role_base
    WHERE is_team OR role_name IN $student_names
), readers(object_id, object_role) AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT object_id, owner_name FROM relations
        UNION ALL
        SELECT object_id, unnest([role_name, 'grp_instructor'])
        FROM relations JOIN role_base USING (schema_name)
        JOIN held ON member_name = owner_name AND granted_name = role_name
        WHERE is_team
        UNION ALL
        SELECT object_id, 'grp_instructor'
        FROM relations JOIN supervised USING (schema_name, owner_name)
        UNION ALL
        SELECT object_id, 'public' FROM relations JOIN held ON member_name = owner_name
        WHERE schema_name = 'public' AND granted_name = 'grp_instructor'
            AND owner_name IN (SELECT role_name FROM role_base WHERE NOT is_team)
        UNION ALL
        SELECT object_id, grantee FROM by_hand WHERE privilege IN ('SELECT', 'ALL')
    )
), entrants(via_schema, schema_role) AS (
    SELECT DISTINCT * FROM (
        SELECT schema_name, owner_name FROM catalog_object WHERE kind_code = 'n'
        UNION ALL
        SELECT schema_name, grantee FROM catalog_object JOIN by_hand USING (object_id)
        WHERE kind_code = 'n' AND privilege IN ('USAGE', 'ALL')
        UNION ALL SELECT schema_name, 'grp_instructor' FROM supervised
        UNION ALL SELECT 'public', 'public'
    )
), rights AS (
    SELECT object_id AS via_id, object_role, schema_role
    FROM relations JOIN readers USING (object_id) JOIN entrants ON via_schema = schema_name
    UNION SELECT object_id, 'pg_superuser', 'pg_superuser' FROM relations
), shows AS MATERIALIZED (
    SELECT DISTINCT v.object_id AS view_id, r.object_id AS shown_id
    FROM (SELECT *, unnest(depends_on) AS entry FROM relations WHERE kind_code IN ('v', 'm')) v
    JOIN relations r ON r.schema_name = entry.schema_name AND r.object_name = entry.object_name
    JOIN readers ON readers.object_id = r.object_id
    WHERE object_role IN (v.owner_name, 'public')
        OR EXISTS (FROM held WHERE member_name = v.owner_name AND granted_name = object_role)
        OR v.owner_name IN (SELECT role_name FROM server_role WHERE is_superuser)
), paths(object_id, schema_name, via_id, visited) AS (
    SELECT object_id, schema_name, object_id, [object_id] FROM relations
    WHERE schema_name IN (SELECT schema_name FROM role_base)
    UNION
    SELECT object_id, schema_name, view_id, list_append(visited, view_id)
    FROM paths JOIN shows ON shown_id = via_id WHERE NOT list_contains(visited, view_id)
), ways AS (
    SELECT object_id, schema_name, via_id, (min(len(visited)) - 1)::INT AS depth
    FROM paths GROUP BY ALL
), holders AS MATERIALIZED $effective_roles,
insiders AS MATERIALIZED (
    SELECT schema_name, user_name FROM $access_matrix JOIN holders ON role_name = grantee
    WHERE grantee IN (user_name, 'grp_instructor')
), entitled AS MATERIALIZED (
    SELECT object_role, schema_role, a.user_name
    FROM (SELECT DISTINCT object_role, schema_role FROM rights)
    JOIN holders a ON a.role_name = object_role
    JOIN holders b ON b.role_name = schema_role AND b.user_name = a.user_name
)
SELECT object_id, via_id, object_role, schema_role, depth, count(*) AS outsider_count
FROM ways JOIN rights USING (via_id) JOIN entitled USING (object_role, schema_role)
ANTI JOIN insiders USING (schema_name, user_name)
GROUP BY ALL
