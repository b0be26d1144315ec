"""Rows from a gateway's SQLite database are imported unchanged and exactly once."""

import sqlite3
from contextlib import closing
from decimal import Decimal

import pytest

from promptaudit.sources.schemas import REQUEST_LOGS
from promptaudit.sources.sqlite_log import (
    GATEWAY_COLUMN_NAMES,
    import_sqlite_log,
    read_sqlite_log,
)
from promptaudit.sources.store import read_table
from tests.building import stopped_at_commit, read_stored_rows
from tests.comparing import assert_same_rows


def add_rows(db_file, rows):
    columns = ", ".join(
        f"[{GATEWAY_COLUMN_NAMES.get(name, name)}]" for name in REQUEST_LOGS.columns
    )
    placeholders = ", ".join("?" for _ in REQUEST_LOGS.columns)
    values = [
        [float(cell) if isinstance(cell, Decimal) else cell for cell in row]
        for row in rows
    ]
    with closing(sqlite3.connect(db_file)) as connection, connection:
        connection.execute(f"create table if not exists request_logs ({columns})")
        connection.executemany(
            f"insert into request_logs values ({placeholders})", values
        )


def test_incremental_import_loads_each_row_exactly_once(spark, awkward_dir, tmp_path):
    rows = sorted(
        tuple(row.values()) for row in read_stored_rows(awkward_dir, REQUEST_LOGS)
    )
    db_file = str(tmp_path / "gate way?.db")
    log_dir = str(tmp_path / "log")
    add_rows(db_file, [])
    assert read_sqlite_log(spark, db_file).isEmpty()
    add_rows(db_file, rows[:1])
    import_sqlite_log(spark, db_file, log_dir)
    add_rows(db_file, rows[1:])
    with stopped_at_commit():
        import_sqlite_log(spark, db_file, log_dir)
    for _ in range(2):
        import_sqlite_log(spark, db_file, log_dir)
    assert_same_rows(read_table(spark, log_dir, REQUEST_LOGS), rows)


def test_missing_file_raises_and_is_not_created(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no SQLite file"):
        read_sqlite_log(spark, str(tmp_path / "absent.db"))
    assert not any(tmp_path.iterdir())
