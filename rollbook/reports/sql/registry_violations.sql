-- The constraints that stored records and queued registrations break.
WITH records AS (
    SELECT NULL AS request_id, role_name, full_name, schema_name, is_team FROM role_base
    UNION ALL
    SELECT request_id, role_name, full_name, schema_name, coalesce(role_kind = 'team', false)
    FROM admin_request WHERE request_type = 'create'
), named AS (
    SELECT *, if(role_name LIKE '"%"', role_name[2:-2], lower(role_name)) AS folded FROM records
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY folded) AS namesakes FROM named
), checked AS (
    SELECT request_id, role_name, unnest([
        if(coalesce(trim(role_name, ' '), '') = '', 'blank_name', NULL),
        if(length(folded) > 63, 'long_name', NULL),
        if(folded IN $group_names, 'group_name', NULL),
        if(NOT is_team AND coalesce(trim(full_name, ' '), '') = '', 'blank_full_name', NULL),
        if(trim(schema_name, ' ') = '', 'blank_schema', NULL),
        if(trim(role_name, ' ') <> '' AND namesakes > 1, 'duplicate_name', NULL)
    ]) AS rule_name
    FROM counted
)
SELECT * FROM checked WHERE rule_name IS NOT NULL
