"""Read corpus tables and join results back to documents whose ids may be duplicated or null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, isnull, lit, struct, xxhash64

from promptaudit.llm.expressions import unique_column_name

# Composite document key: the id, plus a text hash to distinguish rows that share an id.
DOC_KEY = ("doc_id", "digest")
DOC_KEY_DDL = "doc_id bigint, digest bigint"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the DOC_KEY columns and `text`, replacing null text with an empty string."""
    text = string_or_empty("text")
    return documents.select(
        col("doc_id").cast("bigint"), xxhash64(text).alias("digest"), text.alias("text")
    )


def document_order(*extra_cols: str) -> Column:
    """Build a struct sort key from DOC_KEY and `extra_cols`, with null ids last."""
    return struct(isnull("doc_id").alias("unnamed"), *DOC_KEY, *extra_cols)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` equals `fold`; false for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def join_on_doc_key(
    documents: DataFrame, *tables: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to `tables`, each of which must have at most one row per DOC_KEY.

    Semi and anti joins only filter; other join types add the tables' non-key columns. The digest
    is computed before the join, so text is not shuffled unless it is used downstream.
    """
    left_digest, right_id, right_digest = (
        unique_column_name(documents, name) for name in ("own", "other_id", "other")
    )
    condition = col("doc_id").eqNullSafe(col(right_id)) & (
        col(left_digest) == col(right_digest)
    )
    joined = documents.withColumn(left_digest, xxhash64(string_or_empty("text")))
    for table in tables:
        if how not in ("left_semi", "left_anti"):
            joined = joined.drop(*table.drop(*DOC_KEY).columns)
        renamed = table.withColumnsRenamed({"doc_id": right_id, "digest": right_digest})
        joined = joined.join(renamed, condition, how).drop(right_id, right_digest)
    return joined.drop(left_digest)
