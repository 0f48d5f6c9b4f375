-- The grants after the registrations.
SELECT DISTINCT *, false AS is_new FROM role_edge
UNION ALL
SELECT *, true FROM (
    SELECT role_name, 'grp_' || role_kind
    FROM $registration_outcomes WHERE status IN ('created', 'updated')
    EXCEPT
    SELECT * FROM $reaches
)
