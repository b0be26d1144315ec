"""Validation gate: run data quality checks on the star schema and record a verdict for each."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from promptaudit.functions.flags import matching_flag_names
from promptaudit.operators.frames import union_all
from promptaudit.session import run_concurrently
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    DEPARTMENTS,
    PARENT_TABLES,
    PII_EVENTS,
    USERS,
    Table,
)
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import Store, read_table
from promptaudit.validation import star_checks

VERDICTS = Table(
    "verdicts",
    {
        "check_name": "string",
        "rows_checked": "bigint",
        "violations": "bigint",
        "first_id": "bigint",
        "passed": "boolean",
    },
    key=("check_name",),
)


def violations_table(table: Table) -> Table:
    """Define the output table for violations, with one row per source row and failed check."""
    return Table(f"offending_{table.name}", {"check_name": "string", **table.columns})


def _checks_by_table() -> dict[Table, dict[str, Column]]:
    def is_missing_parent(parent: Table) -> Column:
        return isnull(f"in_{parent.name}")

    return {
        AUDIT_EVENTS: {
            "orphan_user": is_missing_parent(USERS),
            "orphan_department": is_missing_parent(DEPARTMENTS),
            "impossible_block": star_checks.is_impossible_block(),
            "cleared_without_cost": star_checks.is_cleared_without_cost(),
            "blocked_with_usage": star_checks.is_blocked_with_usage(),
        },
        USERS: {"user_orphan_department": is_missing_parent(DEPARTMENTS)},
        PII_EVENTS: {"orphan_finding": is_missing_parent(AUDIT_EVENTS)},
    }


def _find_violations(
    star_store: Store, table: Table, checks: dict[str, Column]
) -> DataFrame:
    """Evaluate all checks for a table in a single pass and return the violations."""
    df = star_store.require(table)
    for parent in PARENT_TABLES[table]:
        parent_keys = star_store.require(parent).select(
            parent.id_column, lit(True).alias(f"in_{parent.name}")
        )
        df = df.join(parent_keys, parent.id_column, "left")
    return df.withColumn("check_name", explode(matching_flag_names(checks)))


def _summarize_checks(
    df: DataFrame, violations: DataFrame, id_column: str, check_names: list[str]
) -> DataFrame:
    def summarize_check(name: str) -> Column:
        failed_row_id = when(col("check_name") == name, col(id_column))
        return struct(
            lit(name).alias("check_name"),
            count(failed_row_id).alias("violations"),
            F.min(failed_row_id).alias("first_id"),
        )

    row_count = df.agg(count("*")).scalar()
    return (
        violations.agg(array(*map(summarize_check, check_names)).alias("verdicts"))
        .select(inline("verdicts"))
        .withColumns({"rows_checked": row_count, "passed": col("violations") == 0})
    )


def run_validation_gate(spark: SparkSession, star_dir: str, out_dir: str) -> bool:
    """Run every check, write the violations and verdicts, and return whether all passed."""
    star_store = Store(spark, star_dir)
    output_store = Store(spark, out_dir)

    def validate_table(table: Table, checks: dict[str, Column]) -> DataFrame:
        violations = output_store.replace(
            violations_table(table), _find_violations(star_store, table, checks)
        )
        return _summarize_checks(
            star_store.require(table), violations, table.id_column, list(checks)
        )

    summaries = run_concurrently(
        spark, [partial(validate_table, *entry) for entry in _checks_by_table().items()]
    )
    verdicts = output_store.replace(VERDICTS, union_all(summaries))
    output_store.commit()
    return all(verdict.passed for verdict in verdicts.collect())


def query_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation gate on the star schema in `data_dir` and return the stored verdicts."""
    out_dir = new_folder(spark, "gate")
    run_validation_gate(spark, data_dir, out_dir)
    return read_table(spark, out_dir, VERDICTS)
