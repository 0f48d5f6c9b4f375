import pytest

from rollbook.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture
def as_if_large(with_settings):
    """Simulate a large corpus: no broadcast joins, no partition coalescing, small Arrow batches."""
    with_settings(
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
