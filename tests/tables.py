"""Helpers for building small test warehouses. All names and log lines are synthetic."""

import os
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook import catalogue, sample_term
from rollbook.sources.schemas import LOG_FIELDS, SOURCE_TABLES
from rollbook.sources.warehouse import Warehouse

NOON = datetime(2024, 11, 20, 12)

# All entry points, bound to the sample term's dates and users where those arguments are required.
QUERIES = {
    name: getattr(sample_term, name, query)
    for name, query in catalogue.discover_entry_points().items()
}

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array": pa.list_(
        pa.struct({"schema_name": pa.string(), "object_name": pa.string()})
    ),
}
# The activity tables have additional columns that are populated only by load jobs.
INPUT_COLUMN_COUNTS = {"connection_activity": 5, "ddl_activity": 5}


def sample_dir(size):
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def append_rows(data_dir, table, rows):
    """Append a Parquet part file to a table. Rows are tuples or dicts; missing columns are null."""
    columns = re.findall(r"(\w+) (\w+)", SOURCE_TABLES[table])[
        : INPUT_COLUMN_COUNTS.get(table)
    ]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part_number}.parquet"
    )


def write_tables(data_dir, **tables):
    for table in SOURCE_TABLES:
        append_rows(data_dir, table, tables.pop(table, []))
    assert not tables
    return str(data_dir)


def read_committed_rows(spark, data_dir, table, *columns):
    """Return the committed rows of a table as tuples."""
    df = Warehouse(spark, data_dir).read(table)
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]


def user(name, schema=None):
    return (name, f"Full {name}", False, schema or name, None)


def team(name, schema=None):
    return (name, None, True, schema or name, None)


def account(name, superuser=False, limit=-1):
    return (name, superuser, False, False, True, limit)


def make_catalog_object(object_id, schema, name, kind, owner, parent=None, needs=()):
    depends_on = [{"schema_name": s, "object_name": o} for s, o in needs]
    return (
        object_id,
        schema,
        name,
        kind,
        owner,
        "" if kind == "p" else None,
        parent,
        depends_on,
    )


def make_requests(*specs):
    """Build admin_request rows from (request_type, role_name, extra_fields), with IDs from 1."""
    return [
        {
            "request_id": request_id,
            "requested_at_utc": NOON,
            "requested_by": "tutor",
            "request_type": request_type,
            "role_name": role_name,
            **extra_fields,
        }
        for request_id, (request_type, role_name, extra_fields) in enumerate(specs, 1)
    ]


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def make_log_line(
    session_id, line_number, timestamp, message, user_name="ann", **overrides
):
    return {
        "log_time": timestamp,
        "user_name": user_name,
        "database_name": "main",
        "session_id": session_id,
        "session_line_num": line_number,
        "error_severity": "LOG",
        "message": message,
        "file_date": timestamp.date(),
        **overrides,
    }


def make_csv_record(**overrides):
    """Build a CSV log record from valid defaults, inserting any overrides verbatim."""
    defaults = {
        "log_time": "2024-11-20 07:00:00.000 EST",
        "user_name": '"ann"',
        "database_name": '"main"',
        "session_id": "a.1",
        "session_line_num": "1",
        "message": '"connection authorized: user=ann"',
    }
    return ",".join((defaults | overrides).get(name, "") for name in LOG_FIELDS)
