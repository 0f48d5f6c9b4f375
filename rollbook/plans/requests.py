"""Parsing and validation rules for each type of administration request.

The ``parse_*`` functions normalize raw arguments into stored names. The ``*_status`` expressions
define each type's rules once, over state columns that the caller has joined to the request. Batch
jobs read that state from the stored tables; replay uses the state just before each request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import first_matching_label, is_true
from rollbook.functions.names import (
    normalize_identifier,
    group_for_role_kind,
    is_invalid_role_name,
    is_blank,
    is_null_or_blank,
    is_too_long,
)
from rollbook.functions.objects import (
    DISPOSITIONS,
    DROP,
    FOREIGN_TABLE,
    FUNCTION,
    REASSIGN_DISPOSITIONS,
    INDEX,
    LEAVE,
    TOAST,
    is_kind,
    parse_kind_code,
    normalise_disposition,
)

CREATED, UPDATED = "created", "updated"
DROPPED, UNRECORDED = "dropped", "unrecorded"

# Statuses of requests that were applied or were no-ops.
SUCCESS_STATUSES = (
    *(CREATED, UPDATED, "edited", DROPPED, UNRECORDED),
    *("granted", "already_member", "repeat", "revoked", "unchanged"),
    *("added", "removed", "inherited", "emptied"),
    *("moved", "skipped"),
)

OBJECT_KEY = ["kind_code", "schema_name", "object_name", "signature"]


def parse_registrations(requests: DataFrame) -> DataFrame:
    """Parse ``create`` requests into registry rows with ``request_id`` and the ``group_name`` to grant."""
    role_name = normalize_identifier(F.trim("role_name"))
    return requests.select(
        "request_id",
        role_name.alias("role_name"),
        F.trim("full_name").alias("full_name"),
        F.col("role_kind").eqNullSafe("team").alias("is_team"),
        F.coalesce(normalize_identifier(F.trim("schema_name")), role_name).alias(
            "schema_name"
        ),
        "extra_info",
        group_for_role_kind("role_kind").alias("group_name"),
    )


def registration_status() -> Column:
    """Return the status of a ``create`` request.

    Requires ``known_is_team``, ``has_other_schema``, ``schema_is_taken`` and ``name_clashes``.
    """
    rules = {
        "bad_kind": F.col("group_name").isNull(),
        "bad_name": is_invalid_role_name("role_name"),
        "bad_full_name": ~F.col("is_team") & is_null_or_blank("full_name"),
        "bad_schema": is_blank("schema_name") | is_too_long("schema_name"),
        "kind_change": F.col("known_is_team") != F.col("is_team"),
        "schema_change": F.col("has_other_schema"),
        "schema_taken": F.col("schema_is_taken"),
        UPDATED: F.col("known_is_team").isNotNull(),
        "name_clash": F.col("name_clashes"),
    }
    return first_matching_label(rules, CREATED)


def parse_edits(requests: DataFrame) -> DataFrame:
    """Parse ``edit`` requests, normalizing the role name."""
    return requests.select(
        "request_id",
        normalize_identifier("role_name").alias("role_name"),
        "full_name",
        "extra_info",
        "schema_name",
    )


def edit_status() -> Column:
    """Return the status of an ``edit`` request.

    Requires ``known_is_team``, which is null for an unregistered role.
    """
    rules = {
        "not_known": F.col("known_is_team").isNull(),
        "schema_edit": F.col("schema_name").isNotNull(),
        "bad_full_name": ~F.col("known_is_team") & is_blank("full_name"),
    }
    return first_matching_label(rules, "edited")


def parse_grants(requests: DataFrame) -> DataFrame:
    """Parse role or team membership requests into (request_id, member_name, granted_name)."""
    return requests.select(
        "request_id",
        normalize_identifier("role_name").alias("member_name"),
        normalize_identifier("target_name").alias("granted_name"),
    )


def grant_status() -> Column:
    """Return the status of a grant request.

    Requires ``is_defined``, ``role_is_defined``, ``is_member``, ``closes_cycle`` and ``is_repeat``.
    """
    rules = {
        "not_defined": ~F.col("is_defined") | ~F.col("role_is_defined"),
        "already_member": (F.col("member_name") == F.col("granted_name"))
        | F.col("is_member"),
        "cycle": F.col("closes_cycle"),
        "repeat": F.col("is_repeat"),
    }
    return first_matching_label(rules, "granted")


def parse_revocations(requests: DataFrame) -> DataFrame:
    """Parse ``revoke`` requests into (request_id, member_name, granted_name)."""
    return requests.select(
        "request_id",
        normalize_identifier("role_name").alias("member_name"),
        group_for_role_kind("role_kind").alias("granted_name"),
    )


def revocation_status() -> Column:
    """Return the status of a ``revoke`` request.

    Requires ``is_defined``, ``is_known``, ``is_member``, ``is_direct`` and ``is_repeat``.
    """
    rules = {
        "bad_group": F.col("granted_name").isNull(),
        "not_defined": ~F.col("is_defined"),
        "not_known": ~F.col("is_known"),
        "not_member": ~F.col("is_member"),
        "revoked": F.col("is_direct") & ~F.col("is_repeat"),
    }
    return first_matching_label(rules, "unchanged")


def team_validation_rules() -> dict[str, Column]:
    """Return the validation rules that apply to any (student, team) pair."""
    return {
        "not_student": ~F.col("is_student"),
        "not_team": F.col("team_schema").isNull(),
    }


def team_join_status() -> Column:
    """Return the status of a request to add a student to a team.

    Requires ``is_student``, ``team_schema`` (null if no such team), ``is_member`` and ``is_repeat``.
    """
    is_already_member = F.col("is_member") | F.col("is_repeat")
    return first_matching_label(
        {**team_validation_rules(), "already_member": is_already_member}, "added"
    )


def team_leave_status() -> Column:
    """Return the status of a request to remove a student from a team.

    Requires the same columns as ``team_join_status``, plus ``is_direct`` and ``has_foreign_table``.
    """
    rules = {
        **team_validation_rules(),
        "not_member": ~F.col("is_member"),
        "foreign_table": F.col("has_foreign_table"),
        "repeat": F.col("is_repeat"),
        "removed": F.col("is_direct"),
    }
    return first_matching_label(rules, "inherited")


def parse_remove_all_requests(requests: DataFrame) -> DataFrame:
    """Parse ``remove_all_from_team`` requests into (request_id, granted_name)."""
    return parse_grants(requests).drop("member_name")


def remove_all_status() -> Column:
    """Return the status of a ``remove_all_from_team`` request.

    Requires ``team_schema`` and ``blocked``, which is true if any student cannot be removed.
    """
    rules = {"not_team": F.col("team_schema").isNull(), "blocked": F.col("blocked")}
    return first_matching_label(rules, "emptied")


def parse_drop_requests(requests: DataFrame) -> DataFrame:
    """Parse ``drop`` requests and fill in defaults. The new owner defaults to the requester."""
    disposition = normalise_disposition("disposition")
    new_owner = F.coalesce(
        normalize_identifier(F.trim("target_name")), F.col("requested_by")
    )
    return requests.select(
        "request_id",
        normalize_identifier("role_name").alias("role_name"),
        group_for_role_kind("role_kind").alias("group_name"),
        disposition.alias("disposition"),
        F.when(disposition.isin(*REASSIGN_DISPOSITIONS), new_owner).alias("new_owner"),
        is_true("drop_from_server").alias("drop_from_server"),
        F.coalesce("ok_if_member", F.lit(True)).alias("ok_if_member"),
    )


def drop_status() -> Column:
    """Return the status of a ``drop`` request.

    Requires ``is_known``, ``is_defined``, ``stays_in_group``, ``owner_is_defined`` and
    ``is_needed``, which is true if another owner's object depends on one of the role's objects.
    """
    disposition = F.col("disposition")
    new_owner = F.col("new_owner")
    is_reserved = new_owner.isin(*settings.GROUPS, settings.ADMIN_ROLE)
    rules = {
        "not_known": ~F.col("is_known"),
        UNRECORDED: ~F.col("is_defined"),
        "still_member": ~F.col("ok_if_member") & F.col("stays_in_group"),
        "bad_disposition": ~disposition.isin(*DISPOSITIONS),
        "needs_server_role": disposition.isin(LEAVE, DROP) & F.col("drop_from_server"),
        "bad_owner": new_owner.isNotNull() & (is_reserved | ~F.col("owner_is_defined")),
        "has_dependents": (disposition == DROP) & F.col("is_needed"),
    }
    return first_matching_label(rules, DROPPED)


def _new_owner_column() -> Column:
    return F.coalesce(normalize_identifier("target_name"), F.col("requested_by")).alias(
        "new_owner"
    )


def signature() -> Column:
    """Return the argument types that identify a function overload, or an empty string for other kinds."""
    return F.when(is_kind(FUNCTION), F.col("arg_types")).otherwise("")


def parse_object_reassignments(requests: DataFrame) -> DataFrame:
    """Parse ``reassign_object`` requests, deriving the target object's ``OBJECT_KEY`` columns."""
    return requests.select(
        "request_id",
        "object_kind",
        parse_kind_code("object_kind").alias("kind_code"),
        normalize_identifier("schema_name").alias("schema_name"),
        normalize_identifier("object_name").alias("object_name"),
        "arg_types",
        _new_owner_column(),
    ).withColumn("signature", signature())


def object_reassignment_status() -> Column:
    """Return the status of a ``reassign_object`` request.

    Requires ``object_id`` (null if no object matches the key) and ``owner_is_defined``.
    """
    rules = {
        "skipped": F.col("object_kind").isNull() | is_kind(INDEX, TOAST),
        "unsupported": is_kind(FOREIGN_TABLE),
        "bad_kind": F.col("kind_code").isNull(),
        "no_object": F.col("object_id").isNull(),
        "bad_owner": ~F.col("owner_is_defined"),
    }
    return first_matching_label(rules, "moved")


def parse_schema_reassignments(requests: DataFrame) -> DataFrame:
    """Parse ``reassign_in_schema`` requests into (request_id, schema_name, owner_name, new_owner)."""
    return requests.select(
        "request_id",
        normalize_identifier("schema_name").alias("schema_name"),
        normalize_identifier("role_name").alias("owner_name"),
        _new_owner_column(),
    )


def schema_reassignment_status() -> Column:
    """Return the status of a ``reassign_in_schema`` request.

    Requires ``owner_is_defined`` and ``has_foreign_table``.
    """
    rules = {
        "bad_owner": ~F.col("owner_is_defined"),
        "foreign_table": F.col("has_foreign_table"),
    }
    return first_matching_label(rules, "moved")
