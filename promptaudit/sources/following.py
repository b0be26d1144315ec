"""Watermarks and deduplication for incremental table reads."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from promptaudit.operators.frames import union_all
from promptaudit.operators.ranges import in_ranges, compute_covering_ranges
from promptaudit.sources.schemas import Table
from promptaudit.sources.store import LOAD_NO, Store

HIGHEST_ID = "highest_id"


def is_unprocessed(
    source: Store, table: Table, watermarks: Mapping[str, Any]
) -> Column:
    """Return a predicate for committed rows above the id watermark or the load watermark.

    Plain tables are appended in id order, but job output may contain late-arriving ids: the intake
    job logs a request under its original id once the reply arrives.
    """
    load_no = col(LOAD_NO)
    is_committed = load_no.isNull() | (load_no < source.load_no)
    if watermarks.get(HIGHEST_ID) is None:
        return is_committed
    is_new = col(table.id_column) > watermarks[HIGHEST_ID]
    if source.follower_mark in watermarks:
        is_new |= load_no > watermarks[source.follower_mark]
    return is_committed & is_new


def advance_watermarks(
    source: Store, watermarks: Mapping[str, Any], max_id: int | None
) -> dict[str, Any]:
    """Return the watermarks to store after processing rows up to `max_id` from all source loads."""
    load_watermark = (
        {source.follower_mark: source.load_no - 1} if source.load_no > 1 else {}
    )
    return load_watermark | advance_id_watermark(watermarks, max_id)


def advance_id_watermark(
    watermarks: Mapping[str, Any], max_id: int | None
) -> dict[str, int | None]:
    """Return only the updated id watermark, which never decreases."""
    candidates = [
        value for value in (watermarks.get(HIGHEST_ID), max_id) if value is not None
    ]
    return {HIGHEST_ID: max(candidates, default=None)}


def deduplicate_batch(
    store: Store, batch: DataFrame, key: str, seen_tables: Sequence[Table]
) -> DataFrame:
    """Deduplicate the batch on `key` and drop rows whose key is already an id in `seen_tables`."""
    deduplicated = batch.dropDuplicates([key])
    seen_tables = [table for table in seen_tables if store.parts(table)]
    if not seen_tables:
        return deduplicated
    ranges = compute_covering_ranges(batch, col(key))
    seen_ids = (
        store.read(t, in_ranges(t.id_column, ranges)).select(t.id_column)
        for t in seen_tables
    )
    return deduplicated.join(
        union_all(df.toDF(key) for df in seen_ids), key, "left_anti"
    )


def append_unseen_rows(store: Store, table: Table, batch: DataFrame) -> DataFrame:
    """Deduplicate the batch against `table`, then append and return only the new rows."""
    return store.append(
        table, deduplicate_batch(store, table.conform(batch), table.id_column, [table])
    )
