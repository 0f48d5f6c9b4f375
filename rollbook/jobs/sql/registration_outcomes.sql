-- The registrations made one at a time, carrying along the roles and schemas made so far.
WITH RECURSIVE trimmed AS (
    SELECT * REPLACE (
        trim(role_name, ' ') AS role_name, trim(schema_name, ' ') AS schema_name,
        trim(full_name, ' ') AS full_name
    )
    FROM admin_request WHERE request_type = 'create'
), named AS (
    SELECT row_number() OVER (ORDER BY request_id) AS turn, request_id, role_kind, full_name,
        extra_info, role_kind = 'team' AS as_team,
        if(role_name LIKE '"%"', role_name[2:-2], lower(role_name)) AS new_name,
        coalesce(
            if(schema_name LIKE '"%"', schema_name[2:-2], lower(schema_name)), new_name
        ) AS new_schema
    FROM trimmed
), calls AS MATERIALIZED (
    SELECT named.*, is_team AS stored_as_team, role_base.schema_name AS stored_schema,
        new_name IN $group_names AS is_reserved,
        lower(new_name) IN (SELECT lower(role_name) FROM role_base) AS clashes,
        EXISTS (
            FROM catalog_object c
            WHERE kind_code = 'n' AND c.schema_name = new_schema AND owner_name <> new_name
        ) AS is_taken
    FROM named LEFT JOIN role_base ON role_name = new_name
), steps(turn, status, made) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, []::STRUCT(who VARCHAR, team BOOLEAN, home VARCHAR)[]
    UNION ALL
    SELECT turn, outcome, if(
        outcome IN ('created', 'updated'),
        list_append(made, {'who': new_name, 'team': as_team, 'home': new_schema}),
        made
    )
    FROM (
        SELECT calls.*, made, [m FOR m IN made IF m.who = new_name][1] AS earlier,
            CASE
                WHEN coalesce(role_kind, '') NOT IN ('student', 'instructor', 'dbmanager', 'team')
                    THEN 'bad_kind'
                WHEN coalesce(trim(new_name, ' '), '') = '' OR length(new_name) > 63 OR is_reserved
                    THEN 'bad_name'
                WHEN NOT as_team AND coalesce(full_name, '') = '' THEN 'bad_full_name'
                WHEN trim(new_schema, ' ') = '' OR length(new_schema) > 63 THEN 'bad_schema'
                WHEN coalesce(stored_as_team, earlier['team']) <> as_team THEN 'kind_change'
                WHEN coalesce(stored_schema, earlier['home']) <> new_schema THEN 'schema_change'
                WHEN is_taken
                    OR len([m FOR m IN made IF m.home = new_schema AND m.who <> new_name]) > 0
                    THEN 'schema_taken'
                WHEN stored_as_team IS NOT NULL OR earlier IS NOT NULL THEN 'updated'
                WHEN clashes OR list_contains([lower(m.who) FOR m IN made], lower(new_name))
                    THEN 'name_clash'
                ELSE 'created'
            END AS outcome
        FROM steps JOIN calls ON calls.turn = steps.turn + 1
    )
)
SELECT request_id, new_name AS role_name, status, role_kind, full_name, as_team AS is_team,
    new_schema AS schema_name, extra_info
FROM calls JOIN steps USING (turn)
