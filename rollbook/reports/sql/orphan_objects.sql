-- The relations and functions left with a staff group.
SELECT * FROM $named_objects WHERE owner_name IN ('grp_instructor', 'grp_dbmanager')
