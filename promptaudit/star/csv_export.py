"""Export the star schema as CSV, with column statistics for verifying the round trip."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    length,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from promptaudit.operators.frames import union_all
from promptaudit.session import run_concurrently
from promptaudit.sources.csv_files import read_csv, write_csv
from promptaudit.sources.schemas import STAR_TABLES, Table
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import read_tables


def column_profile(df: DataFrame, table: Table) -> DataFrame:
    """Return each column's row, empty and exact distinct counts, plus total length for strings.

    CSV cannot distinguish null from the empty string, so both count as empty. The table is
    unpivoted to one cell per row to profile all columns in one pass and one shuffle of narrow rows.
    """
    string_values = array(*(col(name).cast("string") for name in table.columns))
    is_non_empty = col("text") != ""
    column_stats = (
        df.select(posexplode(string_values).alias("index", "text"))
        .groupBy("index", "text")
        .count()
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_non_empty, 0).otherwise(col("count"))).alias("empty_cells"),
            count_if(is_non_empty).alias("distinct_values"),
            F.sum(length("text") * col("count")).alias("text_chars"),
        )
    )
    fields = [
        struct(lit(name).alias("name"), lit(dtype == "string").alias("is_text"))
        for name, dtype in table.columns.items()
    ]
    column_metadata = df.sparkSession.tvf.posexplode(array(*fields)).toDF(
        "index", "column"
    )
    return column_metadata.join(column_stats, "index", "left").select(
        lit(table.name).alias("table_name"),
        col("column.name").alias("column_name"),
        (col("index") + 1).alias("column_position"),
        *(
            zeroifnull(c).alias(c)
            for c in ("row_count", "empty_cells", "distinct_values")
        ),
        when(col("column.is_text"), zeroifnull("text_chars")).alias("text_chars"),
    )


def export_star_csv(spark: SparkSession, star_dir: str, export_dir: str) -> DataFrame:
    """Write one CSV directory per table, then read the files back and return their profile."""
    tables = zip(STAR_TABLES, read_tables(spark, star_dir, *STAR_TABLES))
    run_concurrently(
        spark, [partial(write_csv, df, export_dir, table) for table, df in tables]
    )
    return union_all(
        column_profile(read_csv(spark, export_dir, table), table)
        for table in STAR_TABLES
    )


def query_star_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as CSV to a new directory and profile the exported files."""
    return export_star_csv(spark, data_dir, new_folder(spark, "csv-export"))
