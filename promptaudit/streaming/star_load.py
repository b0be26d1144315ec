"""Stream the raw log into the star schema, reusing the batch load logic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from promptaudit.sources.following import advance_id_watermark
from promptaudit.sources.schemas import REQUEST_LOGS, STAR_TABLES
from promptaudit.sources.store import Store
from promptaudit.star.load import extend_star, parse_new_rows
from promptaudit.streaming.replay import replay
from promptaudit.streaming.runner import start_incremental_stream


def start_star_load(
    spark: SparkSession, feed_dir: str, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Load each batch into the star schema in `out_dir`, preserving keys and skipping duplicates."""
    return start_incremental_stream(
        spark, feed_dir, [REQUEST_LOGS], out_dir, _load_batch, every
    )


def _load_batch(star: Store, batch: DataFrame) -> None:
    parsed, max_id = parse_new_rows(star, batch)
    extend_star(star, parsed)
    # Batch loads into the same star schema resume from this watermark.
    star.marks |= advance_id_watermark(star.marks, max_id)


def loaded_events(spark: SparkSession, star_dir: str) -> DataFrame:
    """Return each event with its department, user, user's home department and finding count."""
    departments, users, events, findings = map(Store(spark, star_dir).read, STAR_TABLES)
    user_departments = users.join(departments, "department_id").select(
        "user_id", "username", col("department_name").alias("home_department")
    )
    return (
        events.join(findings.groupBy("event_id").count(), "event_id", "left")
        .join(departments, "department_id")
        .join(user_departments, "user_id")
        .select(
            "event_id",
            "event_timestamp",
            "user_id",
            "username",
            "department_id",
            "department_name",
            "home_department",
            "cost_usd",
            zeroifnull("count").alias("finding_count"),
        )
    )


def query_stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log as a stream into a new star schema and return the loaded events."""
    return loaded_events(spark, replay(spark, data_dir, start_star_load, REQUEST_LOGS))
