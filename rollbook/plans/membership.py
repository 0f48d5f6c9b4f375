"""Resolve direct and transitive role memberships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import is_true
from rollbook.operators.graph import Graph
from rollbook.operators.joins import semi_join, with_shuffle_hint


def build_grant_graph(role_edge: DataFrame) -> Graph:
    """Build a directed graph with edges from each member to the roles granted to it."""
    edges = role_edge.selectExpr("member_name AS source", "granted_name AS target")
    return Graph(edges, drop_copies=True)


def get_transitive_roles(
    role_edge: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Return (member_name, granted_name, depth) for the members' direct and inherited roles.

    ``members`` is a single column of names and defaults to all roles. A role that is part of a
    cycle is returned as a member of itself.
    """
    direct_grants = role_edge
    if members is not None:
        direct_grants = semi_join(
            role_edge, with_shuffle_hint(members.toDF("member_name"))
        )
    start_nodes = direct_grants.selectExpr("member_name", "granted_name AS node")
    reachable_roles = build_grant_graph(role_edge).reachable(start_nodes)
    return reachable_roles.selectExpr(
        "member_name", "node AS granted_name", "depth + 1 AS depth"
    )


def get_role_members(role_edge: DataFrame, roles: DataFrame) -> DataFrame:
    """Return (granted_name, member_name) for all direct and indirect members of ``roles``."""
    direct_grants = role_edge.join(
        roles.toDF("granted_name"), "granted_name", "left_semi"
    )
    return _expand_inherited_members(role_edge, direct_grants, of_many_roles=True)


def get_group_members(role_edge: DataFrame, *groups: str) -> DataFrame:
    """Return (granted_name, member_name) for all members of ``groups`` (default: all four)."""
    direct_grants = role_edge.filter(
        F.col("granted_name").isin(*(groups or settings.GROUPS))
    )
    return _expand_inherited_members(role_edge, direct_grants, of_many_roles=False)


def get_team_and_group_members(
    role_base: DataFrame, role_edge: DataFrame, *groups: str
) -> DataFrame:
    """Return (granted_name, member_name) for all teams and the given groups in one traversal."""
    group_names = role_base.sparkSession.range(1).select(F.explode(F.lit(list(groups))))
    return get_role_members(
        role_edge,
        get_registered_teams(role_base).select("team_name").union(group_names),
    )


def _expand_inherited_members(
    role_edge: DataFrame, direct_grants: DataFrame, of_many_roles: bool
) -> DataFrame:
    edges = role_edge.selectExpr("granted_name AS source", "member_name AS target")
    member_graph = Graph(edges, drop_copies=of_many_roles)
    reachable_members = member_graph.reachable(
        direct_grants.selectExpr("granted_name", "member_name AS node")
    )
    return reachable_members.selectExpr("granted_name", "node AS member_name")


def with_group_flags(df: DataFrame, role_edge: DataFrame, name_col: str) -> DataFrame:
    """Add ``in_student``, ``in_instructor``, ``in_dbmanager`` and ``in_team`` for ``name_col``."""
    group_by_flag = {
        f"in_{kind}": settings.GROUP_PREFIX + kind for kind in settings.ROLE_KINDS
    }
    member_flags = (
        get_group_members(role_edge)
        .groupBy(F.col("member_name").alias(name_col))
        .agg(
            *(
                F.bool_or(F.col("granted_name") == group).alias(flag)
                for flag, group in group_by_flag.items()
            )
        )
    )
    joined = df.join(with_shuffle_hint(member_flags), name_col, "left")
    return joined.withColumns({flag: is_true(flag) for flag in group_by_flag})


def get_registered_users(role_base: DataFrame) -> DataFrame:
    """Return the registered users, with ``role_name`` renamed to ``user_name``."""
    users = role_base.filter(~F.col("is_team")).drop("is_team")
    return users.withColumnRenamed("role_name", "user_name")


def get_registered_teams(role_base: DataFrame) -> DataFrame:
    """Return the registered teams, with ``role_name`` renamed to ``team_name``."""
    return (
        role_base.filter("is_team")
        .drop("is_team")
        .withColumnRenamed("role_name", "team_name")
    )


def get_users_with_role(
    role_base: DataFrame, memberships: DataFrame, role: str
) -> DataFrame:
    """Return the registered users who have ``role`` in the (member_name, granted_name) pairs."""
    role_members = memberships.filter(F.col("granted_name") == role)
    user_names = role_members.selectExpr("member_name AS user_name")
    return get_registered_users(role_base).join(
        with_shuffle_hint(user_names), "user_name", "left_semi"
    )


def get_registered_students(role_base: DataFrame, role_edge: DataFrame) -> DataFrame:
    """Return the registered users in the student group."""
    members = get_group_members(role_edge, settings.STUDENT_GROUP)
    return get_users_with_role(role_base, members, settings.STUDENT_GROUP)


def get_team_memberships(role_base: DataFrame, role_edge: DataFrame) -> DataFrame:
    """Return (team_name, member_name) for each user in each team, including via nested teams."""
    team_members = get_role_members(
        role_edge, get_registered_teams(role_base).select("team_name")
    )
    users = get_registered_users(role_base).selectExpr("user_name AS member_name")
    user_members = team_members.join(users, "member_name", "left_semi")
    return user_members.selectExpr("granted_name AS team_name", "member_name")
