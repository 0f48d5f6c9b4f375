"""Streaming job that maintains direct team membership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.names import normalize_identifier
from rollbook.operators.joins import union_all
from rollbook.plans.membership import get_registered_students, get_registered_teams
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.merge import BatchUpsert
from rollbook.streaming.runner import AVAILABLE_NOW, Pace, StreamingJob

_ADD = "add_to_team"
_REMOVE = "remove_from_team"
_REMOVE_ALL = "remove_all_from_team"


def stream_team_membership(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain direct team membership from a stream of add, remove and remove-all requests.

    ``team_history`` stores the latest add and remove for each (team, student) pair, plus each
    team's latest remove-all in a row with a null student. The highest request ID wins, so requests
    may arrive out of order. Students and teams are read once, when the stream starts. Each batch
    processes only the teams it references.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    role_base = store.read("role_base")
    role_edge = store.read("role_edge")
    teams = get_registered_teams(role_base).select("team_name")
    students = get_registered_students(role_base, role_edge).selectExpr(
        "user_name AS student_name"
    )

    def merge_changes(changes: DataFrame) -> None:
        history_merge = BatchUpsert(
            store, "team_history", changes, ["team_name"], "team_name"
        )
        latest = materialize(_latest(union_all(history_merge.matched, changes)))
        membership_merge = BatchUpsert(
            store, "team_membership", latest, ["team_name"], "team_name"
        )
        history_merge.upsert(latest)
        membership_merge.upsert(_current_members(latest))

    def stage_batch(batch: DataFrame) -> None:
        team_requests = batch.join(teams, "team_name")
        is_remove_all = F.col("request_type") == _REMOVE_ALL
        student_requests = team_requests.filter(~is_remove_all).join(
            students, "student_name"
        )
        merge_changes(
            materialize(
                union_all(
                    student_requests,
                    team_requests.filter(is_remove_all).drop("student_name"),
                )
            )
        )

    if not store.snapshot.paths("team_history"):
        grants = role_edge.selectExpr(
            "granted_name AS team_name",
            "member_name AS student_name",
            "true AS was_member",
        )
        merge_changes(grants.join(teams, "team_name").join(students, "student_name"))
        store.commit()

    StreamingJob(
        "team_membership", store, ["admin_request"], _parse_team_requests, stage_batch
    ).run(data_dir, pace)
    return store.read("team_membership")


def _parse_team_requests(requests: DataFrame) -> DataFrame:
    request_type = F.col("request_type")
    request_id = F.col("request_id")
    return requests.filter(request_type.isin(_ADD, _REMOVE, _REMOVE_ALL)).select(
        request_type,
        normalize_identifier("target_name").alias("team_name"),
        normalize_identifier("role_name").alias("student_name"),
        F.when(request_type == _ADD, request_id).alias("last_added"),
        F.when(request_type != _ADD, request_id).alias("last_removed"),
    )


def _latest(history: DataFrame) -> DataFrame:
    columns = ("was_member", "last_added", "last_removed")
    return history.groupBy("team_name", "student_name").agg(
        *(F.max(c).alias(c) for c in columns)
    )


def _current_members(history: DataFrame) -> DataFrame:
    is_remove_all = F.col("student_name").isNull()
    bulk_removals = history.filter(is_remove_all).selectExpr(
        "team_name", "last_removed AS last_emptied"
    )
    last_add_id = F.col("last_added")
    last_remove_id = F.greatest("last_removed", "last_emptied")
    never_removed = last_remove_id.isNull() & (
        F.col("was_member") | last_add_id.isNotNull()
    )
    return (
        history.filter(~is_remove_all)
        .join(bulk_removals, "team_name", "left")
        .filter(never_removed | (last_add_id > last_remove_id))
        .select("team_name", "student_name", last_add_id.alias("last_request_id"))
    )
