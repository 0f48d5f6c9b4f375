-- The names that are in any of the four groups.
SELECT DISTINCT member_name FROM $reaches WHERE granted_name IN $group_names
