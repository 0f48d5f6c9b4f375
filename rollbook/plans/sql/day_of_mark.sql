-- The local day of the latest stored connection activity.
SELECT timezone('America/New_York', timezone('UTC', max(activity_at_utc)))::DATE
FROM connection_activity
