"""Write a stream to a directory of tables with exactly-once semantics.

A feed is a directory of source tables. Either files are added to its `<table>.parquet/` over time,
or it is another job's output, whose loads are consumed as they commit. Each batch's output is
committed together with its batch id, so a batch that Spark retries after a restart is a no-op.

Spark orders files by modification time, which is unrelated to id order. Each micro-batch therefore
reads all available data, and the size limit is enforced by processing it in ascending id slices.

Spark's state store suits jobs that can expire old keys. Most jobs here must handle arbitrarily
late rows, so their state could never be evicted. They keep it in the output tables instead, and
each batch reads only the id or date ranges that it affects.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, struct, substring_index
from pyspark.sql.streaming import StreamingQuery

from promptaudit.operators.frames import filter_above_watermark, union_all
from promptaudit.sources import files
from promptaudit.sources.schemas import Table
from promptaudit.sources.scratch import temporary_folder
from promptaudit.sources.store import COMMITS_DIR, LOAD_NO, Store, publish

BATCH_BYTES_SETTING = "spark.promptaudit.maxBytesPerBatch"

# Takes the output store and the new rows of each source table, and writes without committing.
ApplyBatch = Callable[..., object]


def read_feed(spark: SparkSession, feed_dir: str, table: Table) -> DataFrame:
    """Read a plain Parquet table as a file stream using its declared schema."""
    location = f"{feed_dir}/{table.name}.parquet"
    if not files.exists(spark, location):
        raise FileNotFoundError(f"there is no folder of files {location} to follow")
    return spark.readStream.schema(table.ddl).parquet(location)


def is_job_output(spark: SparkSession, feed_dir: str, tables: Sequence[Table]) -> bool:
    """Return whether the feed's tables are written as committed loads rather than plain files."""
    feed = Store(spark, feed_dir)
    return feed.load_no > 1 and all(
        feed.has_loads(t) or not feed.parts(t) for t in tables
    )


def start_incremental_stream(
    spark: SparkSession,
    feed_dir: str,
    tables: Sequence[Table],
    out_dir: str,
    apply_batch: ApplyBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Apply the feed's new rows to the tables in `out_dir`, resuming from the last checkpoint.

    `every` is the trigger interval, such as '1 minute'. If it is omitted, the query processes the
    available data and terminates.
    """

    def process_files(
        store: Store, batch: DataFrame, progress: Mapping[str, Any]
    ) -> None:
        new_rows = [batch.dropna(subset=t.name).select(f"{t.name}.*") for t in tables]
        _apply_in_slices(store, dict(zip(tables, new_rows)), apply_batch, progress)

    def process_commits(
        store: Store, commits: DataFrame, progress: Mapping[str, Any]
    ) -> None:
        feed = Store(store.spark, feed_dir)
        last_processed = store.marks.get(feed.follower_mark, -1)
        latest_load = max(last_processed, commits.agg(F.max(LOAD_NO)).first()[0])
        new_rows = {
            table: feed.read_loads(table, last_processed + 1, latest_load)
            for table in tables
        }
        progress = {**progress, feed.follower_mark: latest_load}
        _apply_in_slices(store, new_rows, apply_batch, progress)

    if is_job_output(spark, feed_dir, tables):
        return _start_query(
            _read_commit_stream(spark, feed_dir), out_dir, process_commits, every
        )
    streams = [
        read_feed(spark, feed_dir, t).select(struct("*").alias(t.name)) for t in tables
    ]
    return _start_query(
        union_all(streams, fill_missing=True), out_dir, process_files, every
    )


def start_aggregate_upsert(
    updates: DataFrame, out_dir: str, table: Table, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate into `table` in `out_dir`."""

    def upsert_batch(
        store: Store, batch: DataFrame, progress: Mapping[str, Any]
    ) -> None:
        store.upsert(table, batch)
        store.marks.update(progress)
        store.commit()

    return _start_query(updates, out_dir, upsert_batch, every, "update")


def _read_commit_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream the load number of each commit in an upstream job's output directory."""
    commits = spark.readStream.text(
        f"{feed_dir}/{COMMITS_DIR}", pathGlobFilter="*.json"
    )
    load_no = substring_index("_metadata.file_name", ".", 1).cast("int")
    return commits.select(load_no.alias(LOAD_NO))


def _start_query(
    rows: DataFrame,
    out_dir: str,
    write_batch: Callable[[Store, DataFrame, Mapping[str, Any]], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes `write_batch` each uncommitted batch and the marks to commit."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, out_dir)
        # Track batch ids per query: a new checkpoint resets them and assigns a new query id.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last_batch_of_{query_id}"
        if batch_id > store.marks.get(last_batch_key, -1):
            write_batch(store, batch, {last_batch_key: batch_id})
        else:
            # Already committed, but Spark's state store advances only if the batch is consumed.
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{out_dir}/_stream")
        .trigger(**trigger)
        .start()
    )


def _apply_in_slices(
    store: Store,
    new_rows: Mapping[Table, DataFrame],
    apply_batch: ApplyBatch,
    progress: Mapping[str, Any],
) -> None:
    """Apply and commit a batch, splitting it into slices if its Parquet size exceeds the limit.

    Each commit records the remaining slices, so a restart resumes with exactly those slices.
    """
    max_bytes = store.spark.conf.get(BATCH_BYTES_SETTING, None)
    unfinished = store.marks.pop("unfinished_batch", {})
    remaining = unfinished["slices"] if unfinished.get("batch") == progress else []
    if max_bytes or remaining:
        with temporary_folder(store.spark, "batch") as tmp_dir:
            new_rows = {
                table: publish(
                    rows.sortWithinPartitions(table.id_column),
                    f"{tmp_dir}/{table.name}",
                )
                for table, rows in new_rows.items()
            }
            if not remaining:
                num_slices = math.ceil(
                    files.total_bytes(store.spark, tmp_dir) / int(max_bytes)
                )
                remaining = list(
                    zip(
                        *(
                            _compute_id_slices(r, t.id_column, num_slices)
                            for t, r in new_rows.items()
                        )
                    )
                )
            while True:
                apply_batch(
                    store, *map(_slice, new_rows, new_rows.values(), remaining.pop(0))
                )
                if not remaining:
                    break
                store.marks["unfinished_batch"] = {
                    "batch": progress,
                    "slices": remaining,
                }
                store.commit()
                del store.marks["unfinished_batch"]
    else:
        apply_batch(store, *new_rows.values())
    store.marks.update(progress)
    store.commit()


def _compute_id_slices(
    rows: DataFrame, key: str, num_slices: int
) -> list[tuple[int | None, int | None]]:
    """Return `num_slices` id ranges (lower, upper] of similar row count; None means unbounded."""
    split_points = []
    if num_slices > 1:
        quantiles = [i / num_slices for i in range(1, num_slices)]
        split_points = rows.agg(percentile_approx(key, quantiles)).first()[0] or [
            0
        ] * len(quantiles)
    return list(pairwise([None, *split_points, None]))


def _slice(table: Table, rows: DataFrame, bounds: Sequence[int | None]) -> DataFrame:
    lower, upper = bounds
    rows = filter_above_watermark(rows, table.id_column, lower)
    return rows if upper is None else rows.filter(col(table.id_column) <= upper)
