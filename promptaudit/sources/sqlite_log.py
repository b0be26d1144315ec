"""Ingest a gateway's request log from a SQLite file.

Spark has no native SQLite reader, so each task opens the file read-only and streams one id range
as Arrow batches. The file must be on a mount shared by all executors.
"""

import sqlite3
from collections.abc import Iterable, Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from promptaudit.operators.frames import value_range
from promptaudit.sources.schemas import REQUEST_LOGS
from promptaudit.sources.store import Store

# Source names of the two log columns that are SQL keywords in the gateway's schema.
GATEWAY_COLUMN_NAMES = {"log_timestamp": "timestamp", "log_action": "action"}
ROWS_PER_BATCH = 2000


def read_sqlite_log(
    spark: SparkSession, db_file: str, after_id: int | None = None
) -> DataFrame:
    """Read the `request_logs` rows with ids above `after_id`, up to the max id at call time."""
    if not Path(db_file).is_file():
        raise FileNotFoundError(f"there is no SQLite file {db_file}")
    db_uri = f"{Path(db_file).resolve().as_uri()}?mode=ro"
    with closing(sqlite3.connect(db_uri, uri=True)) as connection:
        bound_queries = (
            f"(select {agg}(id) from {REQUEST_LOGS.name})" for agg in ("min", "max")
        )
        min_id, max_id = connection.execute(
            f"select {', '.join(bound_queries)}"
        ).fetchone()
    if after_id is not None:
        min_id = after_id + 1
    if max_id is None or min_id > max_id:
        return REQUEST_LOGS.empty(spark)

    # SQLite is dynamically typed, so read every value as text and cast it in Spark.
    arrow_schema = pa.schema((name, pa.string()) for name in REQUEST_LOGS.columns)
    select_list = ", ".join(
        f"cast([{GATEWAY_COLUMN_NAMES.get(name, name)}] as text)"
        for name in arrow_schema.names
    )
    query = f"select {select_list} from {REQUEST_LOGS.name} where id between ? and ?"
    stride = (max_id - min_id) // spark.sparkContext.defaultParallelism + 1

    def fetch_id_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(db_uri, uri=True)) as task_connection:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                cursor = task_connection.execute(
                    query, (start, min(start + stride - 1, max_id))
                )
                while rows := cursor.fetchmany(ROWS_PER_BATCH):
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    spark_schema = ", ".join(f"{name} string" for name in arrow_schema.names)
    return REQUEST_LOGS.conform(
        spark.range(min_id, max_id + 1, stride).mapInArrow(
            fetch_id_ranges, spark_schema
        )
    )


def import_sqlite_log(spark: SparkSession, db_file: str, log_dir: str) -> None:
    """Incrementally append new rows from the SQLite file to the raw log in `log_dir`."""
    store = Store(spark, log_dir)
    new_rows = read_sqlite_log(spark, db_file, store.marks.get("highest_imported_id"))
    _, max_id = value_range(store.append(REQUEST_LOGS, new_rows), "id")
    if max_id is not None:
        store.marks["highest_imported_id"] = max_id
        store.commit()
