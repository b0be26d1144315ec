"""Join streaming requests to model replies, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from promptaudit.functions.money import MONEY_TYPE, compute_cost
from promptaudit.functions.times import duration_seconds, interval
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.operators.ranges import in_ranges, compute_covering_ranges
from promptaudit.sources.schemas import MODEL_REPLIES, PROMPT_REQUESTS, Table
from promptaudit.sources.store import Store
from promptaudit.streaming.replay import replay
from promptaudit.streaming.runner import start_incremental_stream

REPLY_TIMEOUT = timedelta(minutes=10)

# Join state for both streams, excluding message text. Rows with a null reply_id are requests.
ARRIVALS = Table(
    "arrivals",
    {
        "request_id": "bigint",
        "reply_id": "bigint",
        "sent_at": "timestamp_ntz",
        "cost_usd": MONEY_TYPE,
    },
    sorted_by="request_id",
)
REQUEST_OUTCOMES = Table(
    "request_outcomes",
    {
        "request_id": "bigint",
        "status": "string",
        "reply_id": "bigint",
        "latency_seconds": "double",
        "cost_usd": MONEY_TYPE,
    },
    key=("request_id",),
    upserted=True,
)


def request_outcomes(
    arrivals: DataFrame, timeout: timedelta = REPLY_TIMEOUT
) -> DataFrame:
    """Match each request to its lowest-id reply sent within `timeout`, or mark it `timed_out`."""
    requests = arrivals.filter(isnull("reply_id"))
    request_times = requests.select(
        "request_id", col("sent_at").alias("received_at")
    ).distinct()
    start = col("received_at")
    end = col("sent_at")
    reply = struct(
        "reply_id", duration_seconds(end - start).alias("latency_seconds"), "cost_usd"
    )
    on_time_replies = (
        arrivals.filter(isnotnull("reply_id"))
        .join(broadcast_if_small(request_times), "request_id")
        .filter(end.between(start, start + interval(timeout)))
        .select("request_id", reply.alias("reply"))
    )
    status = when(isnull("reply"), "timed_out").otherwise("answered")
    return (
        on_time_replies.unionByName(
            requests.select("request_id"), allowMissingColumns=True
        )
        .groupBy("request_id")
        .agg(F.min("reply").alias("reply"))
        .select("request_id", status.alias("status"), "reply.*")
    )


def start_reply_matching(
    spark: SparkSession, feed_dir: str, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `request_outcomes`. A late-arriving reply updates its request's outcome."""
    projected_tables = [
        PROMPT_REQUESTS.only("received_at"),
        MODEL_REPLIES.only("request_id", "replied_at", "input_tokens", "output_tokens"),
    ]
    return start_incremental_stream(
        spark, feed_dir, projected_tables, out_dir, _match_batch, every
    )


def _match_batch(store: Store, requests: DataFrame, replies: DataFrame) -> None:
    reply_rows = replies.select(
        "request_id",
        "reply_id",
        col("replied_at").alias("sent_at"),
        compute_cost(zeroifnull("input_tokens"), zeroifnull("output_tokens")).alias(
            "cost_usd"
        ),
    )
    request_rows = requests.select("request_id", col("received_at").alias("sent_at"))
    arrivals = reply_rows.unionByName(request_rows, allowMissingColumns=True).dropna(
        subset="sent_at"
    )
    affected_ids = broadcast_if_small(
        store.append(ARRIVALS, arrivals.distinct()).select("request_id").distinct()
    )
    id_filter = in_ranges(
        "request_id", compute_covering_ranges(affected_ids, col("request_id"))
    )
    affected_rows = store.read(ARRIVALS, id_filter).join(
        affected_ids, "request_id", "left_semi"
    )
    store.upsert(REQUEST_OUTCOMES, request_outcomes(affected_rows))


def query_stream_reply_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests and replies as streams and return each request's outcome."""
    out_dir = replay(
        spark, data_dir, start_reply_matching, PROMPT_REQUESTS, MODEL_REPLIES
    )
    return Store(spark, out_dir).read(REQUEST_OUTCOMES)
