"""Term rollover: register new students and drop those who are not on any roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.registration import provision_roles, validate_roster
from rollbook.jobs.removal import (
    apply_drops,
    build_drop_requests,
    validate_drops,
    with_reassigned_object_count,
)
from rollbook.jobs.teams import leave_teams
from rollbook.operators.joins import flag_matches, semi_join, with_shuffle_hint
from rollbook.plans.membership import get_registered_students
from rollbook.plans.requests import CREATED, DROPPED, UNRECORDED, UPDATED
from rollbook.plans.standing import GRANT_KEY, team_schemas
from rollbook.sources.roster import STANDARD_LAYOUT, RosterLayout
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse


def term_rollover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    new_owner: str,
    roster_dir: str | None = None,
    layout: RosterLayout = STANDARD_LAYOUT,
    ok_if_member: bool = False,
) -> DataFrame:
    """Start a new term by registering the students on the rosters and dropping all others.

    Departing students are first removed from their teams, which take over their objects in the team
    schemas; the rest are reassigned to ``new_owner``. Each student is validated as an individual
    drop, and rejected drops are written to ``refused_leaver``. A student on a roster is not dropped
    even if their row is rejected. All tables are updated in a single commit.

    Returns every existing and new student with their ``outcome`` (``joined``, ``stayed`` or the
    drop status), the number of teams they left, and the counts of objects reassigned to teams and
    to ``new_owner``.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    draft = store.draft()
    roster = validate_roster(store, roster_dir, layout)
    is_accepted = F.col("status").isin(CREATED, UPDATED)
    students = _flag_students(store, roster)
    departing_students = students.filter(~F.col("is_listed")).select("role_name")

    team_removals = leave_teams(
        draft, _build_team_leave_requests(store, departing_students)
    )
    draft.commit()
    drops = build_drop_requests(
        departing_students, "student", "assign", new_owner, False, ok_if_member
    )
    catalog = draft.read("catalog_object")
    drops = materialize(
        with_reassigned_object_count(validate_drops(draft, drops), catalog)
    )
    apply_drops(draft, drops)
    draft.commit()
    provision_roles(draft, roster.filter(is_accepted))
    draft.commit()

    for table in ("role_base", "server_role", "role_edge", "catalog_object"):
        store.replace(table, draft.read(table))
    store.replace("rejected_roster_row", roster.filter(~is_accepted))
    store.replace(
        "refused_leaver", drops.filter(~F.col("status").isin(DROPPED, UNRECORDED))
    )
    store.commit()
    return _build_report(students, roster.filter(is_accepted), team_removals, drops)


def _flag_students(store: Warehouse, roster: DataFrame) -> DataFrame:
    students = get_registered_students(store.read("role_base"), store.read("role_edge"))
    names = students.selectExpr(
        "user_name AS role_name", "lower(user_name) AS user_name"
    )
    flagged = flag_matches(
        names, with_shuffle_hint(roster.select("user_name")), "is_listed"
    )
    return materialize(flagged.drop("user_name"))


def _build_team_leave_requests(
    store: Warehouse, departing_students: DataFrame
) -> DataFrame:
    """Build a leave request per team grant of these students, in arbitrary but deterministic order."""
    grants = semi_join(
        store.read("role_edge"),
        with_shuffle_hint(departing_students.toDF("member_name")),
    )
    teams = team_schemas(store.read("role_base")).select("granted_name")
    team_grants = semi_join(grants, with_shuffle_hint(teams))
    return team_grants.distinct().withColumn("request_id", F.xxhash64(*GRANT_KEY))


def _build_report(
    students: DataFrame, accepted: DataFrame, team_removals: DataFrame, drops: DataFrame
) -> DataFrame:
    removal_counts = (
        team_removals.filter(F.col("status") == "removed")
        .groupBy(F.col("member_name").alias("role_name"))
        .agg(
            F.count("*").alias("teams_left"),
            F.sum("objects_moved").alias("objects_to_teams"),
        )
    )
    outcome = F.coalesce(
        "status", F.when(F.col("is_listed"), "stayed").otherwise("joined")
    )
    return (
        students.join(accepted.select("role_name").distinct(), "role_name", "full")
        .join(with_shuffle_hint(drops), "role_name", "left")
        .join(with_shuffle_hint(removal_counts), "role_name", "left")
        .select(
            F.col("role_name").alias("user_name"),
            outcome.alias("outcome"),
            "teams_left",
            "objects_to_teams",
            F.col("objects_handed").alias("objects_to_owner"),
        )
        .fillna(0)
    )
