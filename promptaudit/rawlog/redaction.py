"""A redacted export of the raw log for auditors, with all PII scan rule matches masked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from promptaudit.functions import pii
from promptaudit.sources.schemas import REQUEST_LOGS
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import publish, read_table


def redact_log(log_df: DataFrame) -> DataFrame:
    """Redact prompts and responses using the current rules, regardless of the logged labels."""
    redacted_df = log_df.withColumns(
        {
            "redacted_input": pii.redact(col("original_input")),
            "redacted_response": pii.redact(col("ai_response")),
        }
    )
    input_unchanged = col("redacted_input").eqNullSafe(col("original_input"))
    response_unchanged = col("redacted_response").eqNullSafe(col("ai_response"))
    changed = ~(input_unchanged & response_unchanged)
    return redacted_df.select(
        "id",
        "log_action",
        "redacted_input",
        "redacted_response",
        changed.alias("changed"),
    )


def export_redacted_log(spark: SparkSession, log_dir: str, out_dir: str) -> DataFrame:
    """Write the redacted log to `out_dir`. The original text columns are never written."""
    log_df = read_table(spark, log_dir, REQUEST_LOGS)
    return publish(redact_log(log_df), f"{out_dir}/redacted_log.parquet")


def query_redacted_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a redacted copy of the log for auditors and return the stored rows."""
    return export_redacted_log(spark, data_dir, new_folder(spark, "redacted"))
