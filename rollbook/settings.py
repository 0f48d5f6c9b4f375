"""Deployment settings: names, limits and default arguments."""

# Each role kind has a group; membership in that group determines a role's kind.
ROLE_KINDS = ("student", "instructor", "dbmanager", "team")
GROUP_PREFIX = "grp_"
GROUPS = tuple(GROUP_PREFIX + kind for kind in ROLE_KINDS)
STUDENT_GROUP, INSTRUCTOR_GROUP, DBMANAGER_GROUP, TEAM_GROUP = GROUPS

ADMIN_ROLE = "app_admin"
PUBLIC_SCHEMA = "public"

# Name and connection limits enforced by the database server.
MAX_NAME_LENGTH = 63
MAX_SESSION_ID_LENGTH = 17
STUDENT_CONNECTION_LIMIT = 5
NO_CONNECTION_LIMIT = -1

# Placeholder values for activity rows whose session or object was never recorded.
UNKNOWN_SESSION_ID = "00000000.00000000"
UNKNOWN_OBJECT = "N/A"

# Daily log files have no year in their name, so the server overwrites them after a year.
LOG_FILE_FORMAT = "postgresql-%m.%d.csv"
LOG_RETENTION_DAYS = 366

# UTC offset in minutes for each time zone abbreviation in the server log.
LOG_ZONE_OFFSETS = {"UTC": 0, "EDT": -240, "EST": -300}

# Default argument values for the entry points.
DATABASE = "main"
TIME_ZONE = "America/New_York"
