"""Read pending admin requests from the queue and record their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import with_shuffle_hint
from rollbook.plans.requests import SUCCESS_STATUSES
from rollbook.sources.warehouse import Warehouse


def read_pending(warehouse: Warehouse, *request_types: str) -> DataFrame:
    """Return unprocessed requests of the given types, or of all types if none are given."""
    requests = warehouse.read("admin_request")
    if request_types:
        requests = requests.filter(F.col("request_type").isin(*request_types))
    applied_ids = warehouse.read("applied_request").select("request_id")
    rejected_ids = warehouse.read("refused_request").select("request_id")
    return requests.join(applied_ids.union(rejected_ids), "request_id", "left_anti")


def record(warehouse: Warehouse, outcomes: DataFrame) -> None:
    """Record each (request_id, status) as applied if it succeeded, or as rejected otherwise.

    Outcomes are written in the same commit as the requests' effects, so none is applied twice.
    """
    succeeded = F.col("status").isin(*SUCCESS_STATUSES)
    warehouse.append("applied_request", outcomes.filter(succeeded))
    reject_requests(warehouse, outcomes.filter(~succeeded))


def reject_requests(warehouse: Warehouse, outcomes: DataFrame) -> None:
    """Record requests as rejected, keeping their raw arguments so they can be corrected."""
    statuses = with_shuffle_hint(outcomes.select("request_id", "status"))
    warehouse.append(
        "refused_request", warehouse.read("admin_request").join(statuses, "request_id")
    )
