-- The relations and functions of the server's roles.
SELECT * FROM $named_objects WHERE owner_name IN (SELECT role_name FROM server_role)
