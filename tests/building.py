"""Helpers for building small input tables in tests."""

import uuid
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from promptaudit.operators.lookup import BROADCAST_LIMIT_SETTING
from promptaudit.operators.running import SLICE_ROWS_SETTING
from promptaudit.sources.store import Store
from promptaudit.streaming.replay import DELIVERIES_SETTING

NOON = datetime(2026, 3, 2, 12)

# Force small tables through the large-scale code paths, in a time zone that observes DST.
LARGE_SCALE_SETTINGS = {
    SLICE_ROWS_SETTING: "5",
    BROADCAST_LIMIT_SETTING: "-1",
    DELIVERIES_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
}


def _to_arrow_table(table, rows):
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(spark, table, rows):
    return spark.createDataFrame(_to_arrow_table(table, rows), table.ddl)


def write_tables(data_dir, tables):
    """Append one Parquet file to each given table in `data_dir` and return the directory path."""
    for table, rows in tables.items():
        table_path = Path(data_dir, f"{table.name}.parquet")
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table, rows), table_path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir, table):
    """Read a plain Parquet table as a list of dicts, without Spark."""
    return pq.read_table(Path(data_dir, f"{table.name}.parquet")).to_pylist()


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at_commit(number=1):
    """Simulate a crash at the job's n-th commit, with its tables written but not yet visible."""
    original_commit = Store.commit
    commit_counter = count(1)

    def commit_or_fail(store):
        if next(commit_counter) >= number:
            raise OSError("power cut")
        original_commit(store)

    with mock.patch.object(Store, "commit", commit_or_fail):
        with pytest.raises(Exception, match="power cut"):
            yield


def request(request_id, message="Summarise the memo.", **other):
    return {
        "request_id": request_id,
        "received_at": NOON,
        "user_id": "u1",
        "department": "Legal",
        "use_case": "Drafting",
        "message": message,
        **other,
    }


def reply(reply_id, request_id, **other):
    return {
        "reply_id": reply_id,
        "request_id": request_id,
        "replied_at": NOON,
        "ai_response": "Here it is.",
        "input_tokens": 10,
        "output_tokens": 20,
        **other,
    }


def log_row(row_id, **other):
    return {
        "id": row_id,
        "log_timestamp": str(NOON),
        "user_id": "u1",
        "department": "Legal",
        "use_case": "Drafting",
        "original_input": "Summarise the memo.",
        "pii_detected": "none",
        "pii_count": 0,
        "log_action": "CLEARED",
        "input_tokens": 10,
        "output_tokens": 20,
        "total_tokens": 30,
        "cost_usd": Decimal("0.000330"),
        "ai_response": "Here it is.",
        **other,
    }


def event(event_id, time=NOON, decision="CLEARED", cost="0.00033", **other):
    return {
        "event_id": event_id,
        "event_timestamp": time,
        "user_id": 1,
        "department_id": 1,
        "pii_detected": int(decision == "BLOCKED"),
        "routing_decision": decision,
        "prompt_tokens": 10,
        "response_tokens": 20,
        "cost_usd": Decimal(cost),
        **other,
    }


def user(user_id, username=None, department_id=1, role="Clerk"):
    return {
        "user_id": user_id,
        "username": f"u{user_id}" if username is None else username,
        "department_id": department_id,
        "user_role": role,
    }


def department(department_id, name="Legal", cost_center="CC1"):
    return {
        "department_id": department_id,
        "department_name": name,
        "cost_center": cost_center,
    }


def finding(finding_id, event_id, pii_type="SSN", text=None):
    return {
        "pii_event_id": finding_id,
        "event_id": event_id,
        "pii_type": pii_type,
        "matched_text": text,
    }
