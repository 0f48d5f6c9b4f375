"""Reports on schema permissions and access violations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label
from rollbook.functions.names import extract_schema_name
from rollbook.operators.joins import flag_matches, skew_join
from rollbook.plans.activity import aggregate_connection_totals
from rollbook.plans.firings import BEFORE_STATEMENT
from rollbook.plans.membership import (
    get_group_members,
    get_registered_teams,
    get_registered_users,
    get_team_and_group_members,
    get_users_with_role,
)
from rollbook.reports.common import filter_to_students
from rollbook.settings import (
    DBMANAGER_GROUP,
    INSTRUCTOR_GROUP,
    PUBLIC_SCHEMA,
    STUDENT_GROUP,
)
from rollbook.sources import queue
from rollbook.sources.warehouse import Warehouse

# Statements that would destroy a student's provisioned schema.
_SCHEMA_DROP_OPERATIONS = ("DROP SCHEMA", "DROP OWNED")
_GROUPS_WITH_CONNECT = (STUDENT_GROUP, INSTRUCTOR_GROUP, DBMANAGER_GROUP)


def access_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each grantee's access level (``read`` or ``all``) on private, team and public schemas.

    Roles have full access to their own schema, users also to their teams' schemas, and instructors
    to the public schema, which every user can read. The instructor group can read student and team
    schemas; it is listed as a single grantee rather than once per instructor.
    """
    warehouse = Warehouse(spark, data_dir)
    role_base = warehouse.read("role_base")
    role_edge = warehouse.read("role_edge")
    memberships = get_team_and_group_members(
        role_base, role_edge, STUDENT_GROUP, INSTRUCTOR_GROUP
    )
    students_and_teams = get_users_with_role(
        role_base, memberships, STUDENT_GROUP
    ).union(get_registered_teams(role_base))
    read_grants = students_and_teams.select(
        F.lit(INSTRUCTOR_GROUP), "schema_name"
    ).union(get_registered_users(role_base).select("user_name", F.lit(PUBLIC_SCHEMA)))
    write_grants = _write_access(role_base, memberships).withColumn(
        "can_write", F.lit(True)
    )
    access_level = F.when(F.bool_or("can_write"), "all").otherwise("read")
    grants = write_grants.union(read_grants.withColumn("can_write", F.lit(False)))
    return grants.groupBy("grantee", "schema_name").agg(
        access_level.alias("access_level")
    )


def foreign_schema_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit DDL that users ran in a registered or public schema where they lack write access.

    Current permissions are used, so DDL run in the schema of a user's former team is included.
    """
    warehouse = Warehouse(spark, data_dir)
    role_base = warehouse.read("role_base")
    memberships = get_team_and_group_members(
        role_base, warehouse.read("role_edge"), INSTRUCTOR_GROUP
    )
    write_grants = _write_access(role_base, memberships).withColumnRenamed(
        "grantee", "user_name"
    )
    ddl_stats = (
        warehouse.read("ddl_activity")
        .groupBy("user_name", extract_schema_name("ddl_object").alias("schema_name"))
        .agg(
            F.count("*").alias("ddl_count"),
            F.min("statement_started_at_utc").alias("first_at_utc"),
            F.max("statement_started_at_utc").alias("last_at_utc"),
        )
    )
    unauthorized_ddl = ddl_stats.join(
        write_grants, ["user_name", "schema_name"], "left_anti"
    )
    registered_user_ddl = skew_join(
        unauthorized_ddl, get_registered_users(role_base), "user_name", "left_semi"
    )
    return (
        flag_matches(
            registered_user_ddl, role_base.select("schema_name"), "is_registered"
        )
        .filter(F.col("is_registered") | (F.col("schema_name") == PUBLIC_SCHEMA))
        .select(*ddl_stats.columns)
    )


def schema_drop_violations(
    spark: SparkSession, data_dir: str, *, allow_schema_drop: bool = False
) -> DataFrame:
    """Audit students' DROP SCHEMA and DROP OWNED attempts and flag those that succeeded.

    A statement blocked by the guard records only its before-statement trigger event.
    If ``allow_schema_drop`` is set, no violations are returned.
    """
    warehouse = Warehouse(spark, data_dir)
    attempts = (
        warehouse.read("ddl_trigger_event")
        .withColumn("command_tag", F.upper("command_tag"))
        .filter(
            F.col("command_tag").isin(*_SCHEMA_DROP_OPERATIONS)
            & F.lit(not allow_schema_drop)
        )
        .groupBy("statement_id", "user_name", "started_at_utc", "command_tag")
        .agg(F.bool_or(F.col("firing") != BEFORE_STATEMENT).alias("went_through"))
    )
    return filter_to_students(warehouse, attempts).select(*attempts.columns)


def request_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queued requests per caller and type, and flag whether the caller is authorized.

    Only instructors, DB managers and superusers may administer roles. The jobs do not authorize
    queued requests, so run this check before them.
    """
    warehouse = Warehouse(spark, data_dir)
    staff = get_group_members(
        warehouse.read("role_edge"), INSTRUCTOR_GROUP, DBMANAGER_GROUP
    )
    superusers = (
        warehouse.read("server_role").filter("is_superuser").select("role_name")
    )
    administrators = staff.selectExpr("member_name AS requested_by").union(superusers)
    request_counts = (
        queue.read_pending(warehouse)
        .groupBy("requested_by", "request_type")
        .agg(
            F.count("*").alias("request_count"),
            F.min("requested_at_utc").alias("waiting_since_utc"),
        )
    )
    return flag_matches(request_counts, administrators, "may_administer")


def lapsed_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who previously connected to the database but no longer can, with the reason.

    Connecting requires a server role that can log in and, except for superusers, membership in the
    student, instructor or DB manager group.
    """
    warehouse = Warehouse(spark, data_dir)
    group_members = get_group_members(
        warehouse.read("role_edge"), *_GROUPS_WITH_CONNECT
    )
    accounts = warehouse.read("server_role").withColumnRenamed("role_name", "user_name")
    totals = aggregate_connection_totals(warehouse.read("connection_activity"))
    reasons = {
        "no_server_role": F.col("can_login").isNull(),
        "cannot_login": ~F.col("can_login"),
        "no_group": ~F.col("in_group") & ~F.col("is_superuser"),
    }
    return (
        flag_matches(
            totals, group_members.selectExpr("member_name AS user_name"), "in_group"
        )
        .join(accounts, "user_name", "left")
        .withColumn("reason", first_matching_label(reasons))
        .dropna(subset="reason")
        .select("user_name", "reason", "connection_count", "last_connection_at_utc")
    )


def _write_access(role_base: DataFrame, memberships: DataFrame) -> DataFrame:
    renamed_memberships = memberships.selectExpr(
        "member_name AS user_name", "granted_name AS team_name"
    )
    user_memberships = renamed_memberships.join(
        get_registered_users(role_base), "user_name", "left_semi"
    )
    grants = [
        role_base.select(F.col("role_name").alias("grantee"), "schema_name"),
        user_memberships.join(get_registered_teams(role_base), "team_name").select(
            "user_name", "schema_name"
        ),
        get_users_with_role(role_base, memberships, INSTRUCTOR_GROUP).select(
            "user_name", F.lit(PUBLIC_SCHEMA)
        ),
    ]
    return reduce(DataFrame.union, grants)
