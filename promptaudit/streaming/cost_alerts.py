"""Flag incoming requests whose cost is far above their department's running mean.

Keyed state would route all of a department's events through one task. Instead, each department's
history is stored as one aggregate row that seeds a distributed running total over the batch.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from promptaudit.functions.events import sum_columns
from promptaudit.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, safe_divide
from promptaudit.operators.frames import value_range
from promptaudit.operators.running import with_running
from promptaudit.reports.cost_outliers import exceeds_mean
from promptaudit.session import run_concurrently
from promptaudit.sources.following import HIGHEST_ID, append_unseen_rows
from promptaudit.sources.schemas import AUDIT_EVENTS, Table
from promptaudit.sources.store import Store
from promptaudit.streaming.replay import replay
from promptaudit.streaming.runner import start_incremental_stream

EVALUATED_EVENTS = AUDIT_EVENTS.narrowed("judged_events", "department_id", "cost_usd")

# Events that arrived after an event with a higher id had been evaluated.
OUT_OF_ORDER_EVENTS = replace(EVALUATED_EVENTS, name="out_of_order_events")

# Cumulative event count, cumulative cost and maximum `event_id` per department.
DEPARTMENT_HISTORY = Table(
    "department_history",
    {
        "department_id": "bigint",
        "event_id": "bigint",
        "events": "bigint",
        "cost_usd": MONEY_TOTAL_TYPE,
    },
    key=("department_id",),
)
COST_ALERTS = Table(
    "cost_alerts",
    {
        "event_id": "bigint",
        "department_id": "bigint",
        "cost_usd": MONEY_TYPE,
        "prior_events": "bigint",
        "prior_avg_cost": "double",
    },
    key=("event_id",),
)


def start_cost_outliers(
    spark: SparkSession, feed_dir: str, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append to `cost_alerts`, evaluating each event once against events with lower ids.

    An event that arrives after higher ids were evaluated is compared with all events so far,
    included in the mean for later events, and recorded in `out_of_order_events`.
    """
    events = AUDIT_EVENTS.only(*EVALUATED_EVENTS.columns)
    return start_incremental_stream(
        spark, feed_dir, [events], out_dir, _flag_batch, every
    )


def _flag_batch(store: Store, batch: DataFrame) -> None:
    new_events = append_unseen_rows(store, EVALUATED_EVENTS, batch)
    prior_history = store.read(DEPARTMENT_HISTORY).withColumn("is_new", lit(False))
    rows = prior_history.unionByName(
        new_events.withColumns({"events": lit(1), "is_new": lit(True)})
    )
    id_watermark = store.marks.get(HIGHEST_ID)

    def append_alerts() -> None:
        totals = {
            "prior_events": (F.sum, col("events")),
            "prior_cost": (F.sum, col("cost_usd")),
        }
        prior = col("prior_cost"), col("prior_events")
        running = with_running(
            rows, ["is_new", "event_id"], totals, per="department_id"
        )
        alerts = running.filter(exceeds_mean(*prior)).withColumn(
            "prior_avg_cost", safe_divide(*prior)
        )
        store.append(COST_ALERTS, alerts)

    def update_history() -> None:
        totals = rows.groupBy("department_id").agg(
            F.max("event_id").alias("event_id"), *sum_columns("events", "cost_usd")
        )
        history = store.replace(DEPARTMENT_HISTORY, totals)
        _, store.marks[HIGHEST_ID] = value_range(history, "event_id")

    def record_late_events() -> None:
        late_events = new_events.filter(col("event_id") <= id_watermark)
        if not late_events.isEmpty():
            store.append(OUT_OF_ORDER_EVENTS, late_events)

    run_concurrently(store.spark, [append_alerts, update_history, record_late_events])


def query_stream_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events as a stream and return the resulting cost alerts."""
    out_dir = replay(spark, data_dir, start_cost_outliers, AUDIT_EVENTS)
    return Store(spark, out_dir).read(COST_ALERTS)
