import pytest
from pyspark.sql import DataFrameWriter

from rollbook.operators.joins import BROADCAST_LIMIT_SETTING
from rollbook.session import get_session
from tests.tables import sample_dir, write_tables
from tests.tangle import generate_random_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a DST time zone; results must not depend on the time zone."""
    config = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def with_settings(spark):
    """Yield a function that overrides Spark settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scattered(with_settings):
    """Disable AQE partition coalescing so small inputs span many tasks, as on a cluster."""
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def nothing_broadcast(with_settings):
    """Disable broadcast joins so small inputs exercise the large-table code paths."""
    with_settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_LIMIT_SETTING: "-1"}
    )


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(params=["small", "large"])
def either_graph_size(request):
    if request.param == "large":
        request.getfixturevalue("nothing_broadcast")


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tangle(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tangle"), **generate_random_tables(seed=1)
    )


@pytest.fixture
def warehouse(tmp_path):
    """Return a function that writes a warehouse and returns its path; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path / "in", **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out put")
