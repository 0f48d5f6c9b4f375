-- The registry after the registrations.
WITH latest AS (
    SELECT role_name, full_name, is_team, schema_name, extra_info
    FROM $registration_outcomes WHERE status IN ('created', 'updated')
    QUALIFY row_number() OVER (PARTITION BY role_name ORDER BY request_id DESC) = 1
)
SELECT *, if(role_name IN (SELECT role_name FROM role_base), 'updated', 'created') AS outcome
FROM latest
UNION ALL
SELECT *, 'kept' FROM role_base ANTI JOIN latest USING (role_name)
