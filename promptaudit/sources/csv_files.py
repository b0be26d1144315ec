"""Read and write CSV files with headers, using one directory per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from promptaudit.operators.frames import union_all
from promptaudit.sources import files
from promptaudit.sources.csv_records import assemble_records
from promptaudit.sources.schemas import CSV_LINES, STAR_TABLES, USERS, Table
from promptaudit.sources.store import Store

# RFC 4180 quoting. Spark's defaults escape with backslashes, trim cells and drop microseconds.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable across tasks, so limit the rows per file.
ROWS_PER_FILE = 2_000_000


def write_csv(rows: DataFrame, export_dir: str, table: Table) -> None:
    """Write the table to `<export_dir>/<table>/`, overwriting any previous export."""
    writer = rows.select(*table.columns).write.mode("overwrite").options(**_DIALECT)
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(f"{export_dir}/{table.name}")


def read_csv(spark: SparkSession, export_dir: str, table: Table) -> DataFrame:
    """Read a `write_csv` export, failing on a header mismatch or an unparseable cell."""
    reader = spark.read.schema(table.ddl).options(**_DIALECT)
    return reader.csv(
        f"{export_dir}/{table.name}",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_export(
    spark: SparkSession, export_dir: str, required: Sequence[Table] = ()
) -> DataFrame:
    """Read an export's lines from its `csv_lines` table, falling back to its CSV files."""
    store = Store(spark, export_dir)
    if store.parts(CSV_LINES):
        return store.read(CSV_LINES)
    return read_csv_lines(spark, export_dir, required)


def read_csv_lines(
    spark: SparkSession, export_dir: str, required: Sequence[Table] = ()
) -> DataFrame:
    """Read `<table>.csv` or `<table>/*.csv` without validation, returning one row per record.

    Raises FileNotFoundError if there are no files or a `required` table has none. Records are
    numbered by file name and position. A users header may use `role` as an alias for `user_role`,
    and any header may start with the byte order mark (BOM) that spreadsheets write.
    """
    patterns = [
        (table.name, pattern)
        for table in STAR_TABLES
        for pattern in (
            f"{export_dir}/{table.name}.csv",
            f"{export_dir}/{table.name}/*.csv",
        )
        if files.last_match(spark, pattern)
    ]
    present = {name for name, _ in patterns}
    missing = [
        t.name for t in (required if present else STAR_TABLES) if t.name not in present
    ]
    if missing:
        raise FileNotFoundError(
            f"there is no CSV file of {', '.join(missing)} in {export_dir}"
        )
    lines = union_all(
        spark.read.text(pattern, lineSep="\n").select(
            lit(name).alias("target_table"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line_text"),
        )
        for name, pattern in patterns
    )
    text = col("line_text")
    is_user_header = (col("line_no") == 1) & (col("target_table") == USERS.name)
    renamed_header = regexp_replace(text, r'(?<![^,])("?)role\1(?![^,])', "user_role")
    text = when(is_user_header & ~text.contains("user_role"), renamed_header).otherwise(
        text
    )
    records = assemble_records(lines, ["block", "read_order"])
    return CSV_LINES.conform(records.withColumn("line_text", text))
