-- The connection activity table after an import.
SELECT *, false AS is_new FROM connection_activity
UNION ALL
SELECT *, true FROM $imported_connections
