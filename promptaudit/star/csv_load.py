"""Load the star schema from CSV exports, enforcing types, unique keys and foreign keys per line."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from promptaudit.operators.frames import union_all
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.session import run_concurrently
from promptaudit.sources.csv_files import read_export
from promptaudit.sources.csv_lines import (
    INCOMPLETE_FILES,
    REJECTED_LINES,
    bind_lines,
    incomplete_files,
    typed_lines,
)
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    PARENT_TABLES,
    STAR_TABLES,
    Table,
    unique_columns,
)
from promptaudit.sources.scratch import materialize, new_folder, temporary_folder
from promptaudit.sources.store import Store, publish

LOADED = "loaded"
DUPLICATE = "duplicate"
ORPHAN = "orphan"

LINE_ACCOUNT = Table(
    "line_account",
    {
        "target_table": "string",
        "outcome": "string",
        "line_count": "bigint",
        "first_line_id": "bigint",
    },
    key=("target_table", "outcome"),
)

# A load's rejected lines, with their full text and their primary key if it could be parsed.
REJECTED_RECORDS = Table(
    REJECTED_LINES.name,
    {**REJECTED_LINES.columns, "row_id": "bigint", "line_text": "string"},
    key=REJECTED_LINES.key,
)


def filter_accepted(lines: DataFrame) -> DataFrame:
    return lines.filter(col("outcome").isNull())


def rejected(lines: DataFrame) -> DataFrame:
    return lines.filter(col("outcome").isNotNull())


def mark_duplicates(
    lines: DataFrame, table: Table, order_col: str = "line_id"
) -> DataFrame:
    """Reject well-formed lines that repeat a unique value, keeping the first by `order_col`.

    Orphans count as well-formed: an orphan can make later lines duplicates, or be one itself.
    """
    is_well_formed = isnull("outcome") | (col("outcome") == ORPHAN)
    marked = lines
    for column in unique_columns(table):
        sort_key = col("line_id" if column == order_col else order_col)
        grouped = lines.filter(is_well_formed).groupBy(column)
        duplicates = grouped.agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        ).filter("n > 1")
        outcome = when(is_well_formed & (sort_key > col("first")), DUPLICATE).otherwise(
            col("outcome")
        )
        marked = marked.join(broadcast_if_small(duplicates.drop("n")), column, "left")
        marked = marked.withColumn("outcome", outcome).drop("first")
    return marked


def mark_orphans(lines: DataFrame, parents: Mapping[Table, DataFrame]) -> DataFrame:
    """Reject lines whose foreign key has no parent row, unless they are already rejected."""
    for parent, parent_df in parents.items():
        parent_keys = parent_df.select(parent.id_column, lit(True).alias("found"))
        outcome = coalesce("outcome", when(isnull("found"), ORPHAN))
        lines = lines.join(parent_keys, parent.id_column, "left").withColumn(
            "outcome", outcome
        )
        lines = lines.drop("found")
    return lines


def replace_star(
    star: Store, raw_lines: DataFrame, own_export: bool = False
) -> DataFrame:
    """Overwrite the star schema with the exported records, commit, and return counts per outcome.

    Parents are loaded first and children are validated against the stored rows, so rejecting a
    department cascades to its users, their events and those events' findings. Line order is
    arbitrary in this library's exports (`own_export`), so there deduplication keeps the lowest key.
    """
    bound_lines = bind_lines(raw_lines)
    # The file name is often longer than a line's values. Line ids are unique in this library's
    # exports, so drop the name before the joins and look it up by line id for rejected lines.
    deferred_cols = ["file_name"] if own_export else []
    star.start_over(*STAR_TABLES)
    with temporary_folder(star.spark, "typed-lines") as staging_dir:
        loaded_by_table = {}
        rejects_by_table = {}
        totals_by_table = {}
        for table in STAR_TABLES:
            # Each line is parsed, joined to its parents and staged only once.
            lines = typed_lines(bound_lines, table, not own_export).drop(*deferred_cols)
            lines = mark_orphans(
                lines,
                {parent: loaded_by_table[parent] for parent in PARENT_TABLES[table]},
            )
            lines = publish(lines, f"{staging_dir}/{table.name}")
            lines = mark_duplicates(
                lines, table, table.id_column if own_export else "line_id"
            )
            loaded_by_table[table], (
                rejects_by_table[table],
                totals_by_table[table],
            ) = run_concurrently(
                star.spark,
                [
                    partial(star.append, table, filter_accepted(lines)),
                    partial(
                        _quarantine_rejected_lines,
                        lines,
                        table,
                        f"{staging_dir}/{table.name}-rejected",
                    ),
                ],
            )
        rejects = union_all(rejects_by_table.values())
        totals = union_all(totals_by_table.values())
        outcome_counts, _ = run_concurrently(
            star.spark,
            [
                lambda: star.replace(
                    LINE_ACCOUNT, _count_line_outcomes(rejects, totals)
                ),
                lambda: star.replace(
                    REJECTED_RECORDS, _build_rejected_records(rejects, raw_lines)
                ),
            ],
        )
    star.commit()
    return outcome_counts


def _quarantine_rejected_lines(
    lines: DataFrame, table: Table, location: str
) -> tuple[DataFrame, DataFrame]:
    """Write rejected lines and return them with a summary row for accepted lines, in one pass.

    No shuffle may follow the observation: Spark avoids double-counting retried tasks only in a
    job's final stage.
    """
    observation = Observation()
    loaded_id = when(isnull("outcome"), col("line_id"))
    metrics = count(loaded_id).alias("line_count"), F.min(loaded_id).alias(
        "first_line_id"
    )
    outcomes = lines.withColumnRenamed(table.id_column, "row_id").drop(*table.columns)
    rejects = publish(rejected(outcomes.observe(observation, *metrics)), location)
    summary = {"target_table": table.name, "outcome": LOADED, **observation.get}
    columns = [lit(value).alias(name) for name, value in summary.items()]
    return rejects, lines.sparkSession.range(1, numPartitions=1).select(*columns)


def _count_line_outcomes(rejects: DataFrame, loaded_totals: DataFrame) -> DataFrame:
    return (
        rejects.groupBy("target_table", "outcome")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
        .unionByName(loaded_totals.filter(col("line_count") > 0))
    )


def _build_rejected_records(rejects: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Join rejected lines back to their raw text.

    Rejects are usually few enough to broadcast, which avoids shuffling the text of every line.
    """
    missing_cols = [name for name in raw_lines.columns if name not in rejects.columns]
    return raw_lines.select("line_id", *missing_cols).join(
        broadcast_if_small(rejects), "line_id"
    )


def load_star_csv(spark: SparkSession, export_dir: str, star_dir: str) -> DataFrame:
    """Overwrite the star schema from CSV exports and return record counts per outcome.

    Raises if any table has no file, leaving the existing star schema unchanged.
    """
    return replace_star(
        Store(spark, star_dir), read_export(spark, export_dir, STAR_TABLES)
    )


def read_exported_table(
    spark: SparkSession, export_dir: str, table: Table, quarantine_dir: str
) -> DataFrame:
    """Read one table's parseable lines as typed rows with their `line_id`, without checking keys.

    Rejected lines and files with missing columns are recorded in `quarantine_dir`.
    """
    raw_lines = read_export(spark, export_dir)
    lines = materialize(typed_lines(bind_lines(raw_lines, [table]), table))
    quarantine = Store(spark, quarantine_dir)
    rejects = quarantine.replace(REJECTED_LINES, rejected(lines))
    quarantine.replace(INCOMPLETE_FILES, incomplete_files(raw_lines, rejects, table))
    quarantine.commit()
    return filter_accepted(lines).select("line_id", *table.columns)


def query_star_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export in `data_dir` into a new star schema and return line counts per outcome."""
    return load_star_csv(spark, data_dir, new_folder(spark, "star"))


def query_csv_read_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable exported events as typed rows and quarantine the rest."""
    return read_exported_table(
        spark, data_dir, AUDIT_EVENTS, new_folder(spark, "csv-quarantine")
    )
