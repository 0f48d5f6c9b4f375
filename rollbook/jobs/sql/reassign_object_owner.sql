-- The outcome of each request to move one object.
WITH calls AS (
    SELECT *, upper(trim(object_kind, ' ')) AS kind,
        coalesce(folded_target, requested_by) AS new_owner,
        MAP {
            'TABLE': 'r', 'SEQUENCE': 'S', 'VIEW': 'v', 'MATERIALIZED VIEW': 'm', 'TYPE': 'c',
            'FUNCTION': 'p'
        }[kind] AS code
    FROM $folded_requests WHERE request_type = 'reassign_object'
), matched AS (
    SELECT *, (
        SELECT min(object_id) FROM catalog_object c
        WHERE kind_code = code AND c.schema_name = folded_schema AND c.object_name = folded_object
            AND (code <> 'p' OR c.arg_types = calls.arg_types)
    ) AS found
    FROM calls
), judged AS (
    SELECT request_id, new_owner, found,
        CASE
            WHEN kind IS NULL OR kind IN ('INDEX', 'TOAST') THEN 'skipped'
            WHEN kind = 'FOREIGN TABLE' THEN 'unsupported'
            WHEN code IS NULL THEN 'bad_kind'
            WHEN found IS NULL THEN 'no_object'
            WHEN new_owner NOT IN (SELECT role_name FROM server_role) THEN 'bad_owner'
            ELSE 'moved'
        END AS status
    FROM matched
)
SELECT request_id, status, object_id,
    CASE WHEN status = 'moved' THEN
        lag(new_owner, 1, owner_name) OVER (PARTITION BY object_id ORDER BY request_id)
    END AS old_owner,
    new_owner
FROM judged LEFT JOIN catalog_object ON object_id = found AND status = 'moved'
