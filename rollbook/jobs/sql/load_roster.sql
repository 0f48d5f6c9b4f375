-- The outcome of each row of the class lists.
WITH entries AS (
    SELECT row_id,
        if(contains(email, '@'), lower(split_part(trim(email, ' '), '@', 1)), NULL) AS user_name,
        nullif(concat_ws(
            ' ', nullif(trim(first_name, ' '), ''), nullif(trim(middle_name, ' '), ''),
            nullif(trim(last_name, ' '), '')
        ), '') AS full_name,
        student_no AS extra_info
    FROM roster
), alone AS (
    SELECT e.*,
        CASE
            WHEN coalesce(trim(user_name, ' '), '') = '' OR length(user_name) > 63
                OR user_name IN $group_names THEN 'bad_name'
            WHEN e.full_name IS NULL THEN 'bad_full_name'
            WHEN is_team THEN 'kind_change'
            WHEN schema_name <> user_name THEN 'schema_change'
            WHEN EXISTS (
                FROM catalog_object c
                WHERE kind_code = 'n' AND c.schema_name = user_name AND owner_name <> user_name
            ) THEN 'schema_taken'
            WHEN role_name IS NOT NULL THEN 'updated'
            WHEN user_name IN (SELECT lower(role_name) FROM role_base) THEN 'name_clash'
            ELSE 'created'
        END AS outcome
    FROM entries e LEFT JOIN role_base ON role_name = user_name
)
SELECT * EXCLUDE (outcome), if(
    outcome = 'created' AND row_id > min(row_id) OVER (PARTITION BY user_name, outcome),
    'updated', outcome
) AS status
FROM alone
