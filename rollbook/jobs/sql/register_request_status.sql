-- The outcome of each registration.
SELECT request_id, role_name, status FROM $registration_outcomes
