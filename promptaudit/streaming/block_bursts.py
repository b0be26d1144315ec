"""Detect bursts of blocked requests sent by the same user within minutes of each other.

Spark's session windows emit a session only after the watermark closes it. Bursts must be visible
while still open, and a late event can bridge two existing sessions. Sessions are therefore stored
in `block_runs`, and each batch merges its blocked requests into the adjacent sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from promptaudit.functions.events import is_blocked
from promptaudit.functions.times import slot
from promptaudit.operators.ranges import any_of, compute_covering_ranges
from promptaudit.operators.spans import sessionize_spans, aggregate_spans_by_slot
from promptaudit.reports.blocks import MAX_ALLOWED_BLOCKS
from promptaudit.sources.following import append_unseen_rows
from promptaudit.sources.schemas import AUDIT_EVENTS, Table
from promptaudit.sources.store import Store
from promptaudit.streaming.replay import replay
from promptaudit.streaming.runner import start_incremental_stream

BURST_GAP = timedelta(minutes=10)

MERGED_BLOCKS = AUDIT_EVENTS.narrowed("merged_blocks", "user_id", "event_timestamp")

# Sessions of any length. A session merged into an earlier one is marked `absorbed` and inherits
# its end time and count, so neither decreases between row versions. The slot columns bucket the
# timestamps by BURST_GAP, because Parquet pushdown works on integers but not on timestamp_ntz.
BLOCK_RUNS = Table(
    "block_runs",
    {
        "user_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "blocked_count": "bigint",
        "absorbed": "boolean",
        "first_slot": "bigint",
        "last_slot": "bigint",
    },
    key=("user_id", "started_at"),
    upserted=True,
    sorted_by="started_at",
)


def start_block_bursts(
    spark: SparkSession, feed_dir: str, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains `block_runs`. Use `current_bursts` to read the bursts."""
    events = AUDIT_EVENTS.only(*MERGED_BLOCKS.columns, "routing_decision")
    return start_incremental_stream(
        spark, feed_dir, [events], out_dir, _merge_batch, every
    )


def _merge_batch(store: Store, batch: DataFrame) -> None:
    blocks = append_unseen_rows(store, MERGED_BLOCKS, batch.filter(is_blocked()))
    # A blocked request can extend a session in its own slot or in either adjacent slot.
    slot_filter = any_of(
        f"last_slot >= {first - 1} and first_slot <= {last + 1}"
        for first, last in compute_covering_ranges(
            blocks, slot(col("event_timestamp"), BURST_GAP)
        )
    )
    stored_runs = store.read(BLOCK_RUNS, where=slot_filter).filter(~col("absorbed"))
    count = F.count("*").alias("blocked_count")
    new_spans = aggregate_spans_by_slot(
        blocks, "user_id", "event_timestamp", BURST_GAP, [count]
    )
    spans = new_spans.withColumn("is_new", lit(True)).unionByName(
        stored_runs.select(*new_spans.columns).withColumn("is_new", lit(False))
    )
    run_window = Window.partitionBy("user_id", "span_no")
    merged = sessionize_spans(spans, "user_id", BURST_GAP).withColumns(
        {
            "ended_at": F.max("ended_at").over(run_window),
            "blocked_count": F.sum("blocked_count").over(run_window),
            "absorbed": col("started_at") > F.min("started_at").over(run_window),
            "changed": F.max("is_new").over(run_window),
        }
    )
    is_new_absorbed = col("is_new") & col("absorbed")
    changes = merged.filter(col("changed") & ~is_new_absorbed).select(
        *new_spans.columns, "absorbed"
    )
    slot_columns = {
        "first_slot": slot(col("started_at"), BURST_GAP),
        "last_slot": slot(col("ended_at"), BURST_GAP),
    }
    store.upsert(BLOCK_RUNS, changes.distinct().withColumns(slot_columns))


def current_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return sessions with more than `MAX_ALLOWED_BLOCKS` blocked requests, including open ones."""
    runs = Store(spark, out_dir).read(
        BLOCK_RUNS, where=col("blocked_count") > MAX_ALLOWED_BLOCKS
    )
    return runs.filter(~col("absorbed")).drop("absorbed", "first_slot", "last_slot")


def query_stream_block_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events as a stream and return each user's bursts of blocked requests."""
    return current_bursts(
        spark, replay(spark, data_dir, start_block_bursts, AUDIT_EVENTS)
    )
