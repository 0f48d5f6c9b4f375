"""Authorization checks for the admin request queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label
from rollbook.functions.names import normalize_identifier
from rollbook.jobs.ownership import validate_object_moves
from rollbook.operators.joins import flag_unique_key_matches, flag_matches
from rollbook.plans.membership import get_transitive_roles
from rollbook.settings import DBMANAGER_GROUP, INSTRUCTOR_GROUP
from rollbook.sources import queue
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse

ALLOWED = "allowed"

_OWNER_COLUMNS = ("old_owner", "new_owner")


def authorize_admin_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check caller permissions for pending requests and reject unauthorized ones with a reason.

    A caller must be able to log in and be a superuser or staff member. Staff need the create-role
    privilege for grants, and membership in both the old and new owner roles to reassign objects.

    Authorized requests are copied to ``allowed_request`` and stay in the queue. Rejected ones are
    appended to ``refused_request``, so later jobs on ``output_dir`` skip them.
    """
    store = Warehouse.for_job(spark, data_dir, output_dir)
    requests = queue.read_pending(store)
    callers = materialize(requests.select("requested_by").distinct())
    grants = get_transitive_roles(store.read("role_edge"), callers).filter(
        "member_name <> granted_name"
    )
    roles = callers.selectExpr("requested_by", "requested_by AS role").union(
        grants.drop("depth")
    )

    accounts = store.read("server_role").withColumnRenamed("role_name", "requested_by")
    enriched = _with_owners(store, requests).join(accounts, "requested_by", "left")
    staff = roles.filter(F.col("role").isin(INSTRUCTOR_GROUP, DBMANAGER_GROUP)).drop(
        "role"
    )
    enriched = flag_matches(enriched, staff, "is_staff")
    for owner in _OWNER_COLUMNS:
        enriched = flag_unique_key_matches(
            enriched, roles.withColumnRenamed("role", owner), f"holds_{owner}"
        )
    lacks_old_role, lacks_new_role = (
        F.col(c).isNotNull() & ~F.col(f"holds_{c}") for c in _OWNER_COLUMNS
    )
    rules = {
        "unknown_caller": F.col("can_login").isNull(),
        "cannot_login": ~F.col("can_login"),
        ALLOWED: F.col("is_superuser"),
        "not_staff": ~F.col("is_staff"),
        "cannot_grant": (F.col("request_type") == "grant") & ~F.col("can_create_role"),
        "not_owner": lacks_old_role | lacks_new_role,
    }
    status = first_matching_label(rules, ALLOWED).alias("status")
    outcomes = materialize(enriched.select(*requests.columns, status))
    store.replace("allowed_request", outcomes.filter(F.col("status") == ALLOWED))
    store.append("refused_request", outcomes.filter(F.col("status") != ALLOWED))
    store.commit()
    return outcomes.select("request_id", "requested_by", "status")


def _with_owners(store: Warehouse, requests: DataFrame) -> DataFrame:
    """Add ``old_owner`` and ``new_owner``, which are null except for reassignment requests."""
    transfers = validate_object_moves(store).filter(F.col("status") == "moved")
    is_schema_transfer = F.col("request_type") == "reassign_in_schema"
    is_transfer = is_schema_transfer | (F.col("request_type") == "reassign_object")
    return requests.join(
        transfers.select("request_id", "owner_name"), "request_id", "left"
    ).select(
        *requests.columns,
        F.when(is_schema_transfer, normalize_identifier("role_name"))
        .otherwise(F.col("owner_name"))
        .alias("old_owner"),
        F.when(is_transfer, normalize_identifier("target_name")).alias("new_owner"),
    )
