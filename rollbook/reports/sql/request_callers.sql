-- The queued requests per caller and type, and whether the caller may make them.
SELECT requested_by, request_type, count(*) AS request_count,
    min(requested_at_utc) AS waiting_since_utc,
    requested_by IN (
        SELECT member_name FROM $reaches WHERE granted_name IN ('grp_instructor', 'grp_dbmanager')
        UNION SELECT role_name FROM server_role WHERE is_superuser
    ) AS may_administer
FROM admin_request
GROUP BY requested_by, request_type
