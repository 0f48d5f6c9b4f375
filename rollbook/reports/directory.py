"""Reports on registered users and their groups, teams and activity. ``sort`` orders by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import coalesce_zero
from rollbook.operators.graph import connected_components
from rollbook.operators.joins import skew_join, with_group_min
from rollbook.plans.membership import (
    get_registered_teams,
    get_registered_users,
    get_team_memberships,
    with_group_flags,
)
from rollbook.reports.common import sort_if_requested, with_activity_totals
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse


def users(spark: SparkSession, data_dir: str, *, sort: bool = False) -> DataFrame:
    """List every registered user with their groups, activity totals and latest activity."""
    warehouse = Warehouse(spark, data_dir)
    registered_users = get_registered_users(warehouse.read("role_base"))
    users_with_groups = with_group_flags(
        registered_users, warehouse.read("role_edge"), "user_name"
    ).selectExpr(
        *registered_users.columns,
        "in_instructor AS is_instructor",
        "in_student AS is_student",
        "in_dbmanager AS is_dbmanager",
        "in_instructor OR in_student OR in_dbmanager AS has_group_role",
    )
    return sort_if_requested(
        sort, with_activity_totals(warehouse, users_with_groups), "user_name"
    )


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students with their other groups and activity totals."""
    return (
        users(spark, data_dir).filter("is_student").drop("is_student", "has_group_role")
    )


def instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the instructors with their other groups and activity totals."""
    return (
        users(spark, data_dir)
        .filter("is_instructor")
        .drop("is_instructor", "has_group_role")
    )


def dbmanagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the DB managers with their other groups and activity totals."""
    return (
        users(spark, data_dir)
        .filter("is_dbmanager")
        .drop("is_dbmanager", "has_group_role")
    )


def team_members(
    spark: SparkSession, data_dir: str, *, sort: bool = False
) -> DataFrame:
    """List the users in each team, including indirect members through other teams or roles."""
    warehouse = Warehouse(spark, data_dir)
    members = get_team_memberships(
        warehouse.read("role_base"), warehouse.read("role_edge")
    )
    return sort_if_requested(sort, members, "team_name", "member_name")


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every team with its user count, including empty teams."""
    member_counts = team_members(spark, data_dir).groupBy("team_name").count()
    registered_teams = get_registered_teams(
        Warehouse(spark, data_dir).read("role_base")
    )
    teams_with_counts = registered_teams.join(member_counts, "team_name", "left")
    return teams_with_counts.select(
        *registered_teams.columns, coalesce_zero("count").alias("member_count")
    )


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users and teams into connected components of the team membership graph.

    Returns one row per registered role. Each group is named after its minimum role name.
    """
    role_base = Warehouse(spark, data_dir).read("role_base")
    # Represent each user by their first team by name, giving a much smaller graph of only teams.
    members = with_group_min(
        team_members(spark, data_dir), ["member_name"], "team_name", "first_team"
    )
    components = connected_components(
        members.selectExpr("team_name AS a", "first_team AS b")
    )
    first_teams = members.filter(F.col("team_name") == F.col("first_team"))
    role_nodes = role_base.join(
        first_teams.selectExpr("member_name AS role_name", "first_team"),
        "role_name",
        "left",
    ).withColumn("node", F.coalesce("first_team", "role_name"))
    role_components = materialize(
        skew_join(role_nodes, components, "node").select(
            "role_name", "is_team", F.coalesce("component", "node").alias("component")
        )
    )
    groups = role_components.groupBy("component").agg(
        F.min("role_name").alias("group_name"),
        F.count_if(~F.col("is_team")).alias("user_count"),
        F.count_if("is_team").alias("team_count"),
    )
    return skew_join(role_components, groups, "component", "inner").drop("component")
