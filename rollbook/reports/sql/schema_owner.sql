-- Each registered role's schema and its sole owner.
SELECT role_name, schema_name,
    if(count(DISTINCT owner_name) = 1, min(owner_name), NULL) AS owner_name
FROM role_base LEFT JOIN (FROM catalog_object WHERE kind_code = 'n') USING (schema_name)
GROUP BY role_name, schema_name
