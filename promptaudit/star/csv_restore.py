"""Restore a star schema from its own CSV export and report each row's outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from promptaudit.operators.frames import union_all
from promptaudit.sources.csv_files import read_csv_lines
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    DEPARTMENTS,
    PII_EVENTS,
    STAR_TABLES,
    USERS,
)
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import Store
from promptaudit.star.csv_export import export_star_csv
from promptaudit.star.csv_load import LOADED, REJECTED_RECORDS, replace_star

# The column in each table that CSV quoting could corrupt.
TEXT_COLUMNS = {
    DEPARTMENTS: "department_name",
    USERS: "username",
    AUDIT_EVENTS: "routing_decision",
    PII_EVENTS: "matched_text",
}


def restore_star_csv(spark: SparkSession, export_dir: str, star_dir: str) -> DataFrame:
    """Overwrite the star schema from an export written by this library.

    Returns each row's outcome and stored text. Raises if any table has no file, leaving the
    existing star schema unchanged. Departments with the same name are deduplicated by keeping the
    lowest id, so the result does not depend on how rows are distributed across files.
    """
    star = Store(spark, star_dir)
    replace_star(
        star, read_csv_lines(spark, export_dir, required=STAR_TABLES), own_export=True
    )
    loaded_dfs = [
        star.read(table).select(
            lit(table.name).alias("table_name"),
            col(table.id_column).alias("row_id"),
            lit(LOADED).alias("outcome"),
            col(text_col).alias("stored_text"),
        )
        for table, text_col in TEXT_COLUMNS.items()
    ]
    rejects = star.read(REJECTED_RECORDS).select(
        col("target_table").alias("table_name"), "row_id", "outcome"
    )
    return union_all([*loaded_dfs, rejects], fill_missing=True)


def query_star_csv_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema, restore a copy from the files alone and return each row's outcome."""
    export_dir = new_folder(spark, "csv-export")
    export_star_csv(spark, data_dir, export_dir)
    return restore_star_csv(spark, export_dir, new_folder(spark, "star"))
