-- What the change of term does with each student, if the lead instructor is the new owner.
WITH RECURSIVE listed AS MATERIALIZED $load_roster,
students AS MATERIALIZED $student_names,
leavers AS (
    SELECT role_name AS leaver FROM students
    WHERE NOT EXISTS (FROM listed WHERE user_name = lower(role_name))
), departures AS (
    SELECT DISTINCT leaver, granted_name AS team_name, team.schema_name AS team_schema
    FROM leavers JOIN role_edge ON member_name = leaver
    JOIN role_base team ON team.role_name = granted_name AND is_team
    WHERE NOT EXISTS (
        FROM catalog_object c
        WHERE kind_code = 'f' AND c.schema_name = team.schema_name AND owner_name = leaver
    )
), moved AS (
    SELECT leaver, object_id
    FROM departures JOIN $holdings ON schema_name = team_schema AND owner_name = leaver
), kept(leaver, node, is_held) AS (
    SELECT leaver, leaver, false FROM leavers
    UNION
    SELECT leaver, granted_name, true
    FROM kept JOIN (FROM role_edge EXCEPT SELECT leaver, team_name FROM departures)
        ON member_name = node
    WHERE member_name <> leaver OR granted_name <> 'grp_student'
), outcomes AS (
    SELECT user_name,
        CASE
            WHEN user_name NOT IN (FROM students) THEN 'joined'
            WHEN user_name NOT IN (FROM leavers) THEN 'stayed'
            WHEN user_name NOT IN (SELECT role_name FROM server_role) THEN 'unrecorded'
            WHEN user_name IN (SELECT leaver FROM kept WHERE is_held AND node IN $group_names)
                THEN 'still_member'
            WHEN 'headtutor' NOT IN (SELECT role_name FROM server_role) THEN 'bad_owner'
            ELSE 'dropped'
        END AS outcome
    FROM (SELECT user_name FROM listed WHERE status IN ('created', 'updated') UNION FROM students)
)
SELECT user_name, outcome,
    (SELECT count(*) FROM departures WHERE leaver = user_name) AS teams_left,
    (SELECT count(*) FROM moved WHERE leaver = user_name) AS objects_to_teams,
    (
        SELECT count(*) FROM catalog_object
        WHERE outcome = 'dropped' AND owner_name = user_name
            AND object_id NOT IN (SELECT object_id FROM moved)
    ) AS objects_to_owner
FROM outcomes
