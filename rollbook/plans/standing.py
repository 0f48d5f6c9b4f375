"""Look up the stored membership status of the member and role named in a request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.operators.joins import (
    flag_unique_key_matches,
    with_shuffle_hint,
    with_group_min,
)
from rollbook.plans.membership import (
    get_registered_teams,
    get_transitive_roles,
    get_users_with_role,
)

GRANT_KEY = ["member_name", "granted_name"]


def with_role_flag(
    df: DataFrame, role_col: str, roles: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``role_col`` matches a ``role_name`` in ``roles``."""
    return flag_unique_key_matches(
        df,
        with_shuffle_hint(roles.select(F.col("role_name").alias(role_col))),
        flag_col,
    )


def with_membership(requests: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``is_member``, ``is_direct`` and ``is_repeat`` to each (request_id, member, role).

    A request is a repeat if an earlier request has the same member and role.
    """
    with_first_id = with_group_min(
        with_shuffle_hint(requests), GRANT_KEY, "request_id", "first_id"
    )
    return with_first_id.join(with_shuffle_hint(memberships), GRANT_KEY, "left").select(
        *requests.columns,
        F.col("depth").isNotNull().alias("is_member"),
        F.col("depth").eqNullSafe(1).alias("is_direct"),
        (F.col("request_id") > F.col("first_id")).alias("is_repeat"),
    )


def team_schemas(role_base: DataFrame) -> DataFrame:
    """Return the registered teams as (granted_name, team_schema)."""
    teams = get_registered_teams(role_base)
    return teams.selectExpr("team_name AS granted_name", "schema_name AS team_schema")


def student_members(role_base: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the ``member_name`` of each registered user who is a student in ``memberships``."""
    students = get_users_with_role(role_base, memberships, settings.STUDENT_GROUP)
    return students.selectExpr("user_name AS member_name")


def with_team_membership(
    requests: DataFrame, role_base: DataFrame, role_edge: DataFrame
) -> DataFrame:
    """Apply ``with_membership`` and add ``is_student`` and ``team_schema`` (null if not a team)."""
    memberships = get_transitive_roles(role_edge, requests.select("member_name"))
    teams = team_schemas(role_base)
    students = student_members(role_base, memberships)
    enriched = with_membership(requests, memberships).join(
        with_shuffle_hint(teams), "granted_name", "left"
    )
    return flag_unique_key_matches(enriched, with_shuffle_hint(students), "is_student")
