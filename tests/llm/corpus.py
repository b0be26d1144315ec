"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "digest",
    "fresh",
    "_fresh",
    "_own",
    "start",
    "key",
    "count",
    "others",
    "words",
    "a.b",
)


def table(spark, ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark, rows):
    """Create a documents DataFrame from an id-to-text dict or (id, text) pairs."""
    pairs = rows.items() if isinstance(rows, dict) else rows
    return table(spark, "doc_id bigint, text string", pairs)


def with_conflicting_columns(df, *extra_columns):
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_extra_columns_unchanged(rows, *extra_columns):
    assert {
        row[name] for row in rows for name in (*CONFLICTING_COLUMNS, *extra_columns)
    } == {"extra"}


def read_sample_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_sample_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }


def generate_text(seed, word_count):
    """Generate random text that is very unlikely to share a phrase with text from another seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghéü", k=6)) for _ in range(word_count))
