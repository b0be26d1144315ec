"""Validate the star schema's not-null, unique and foreign key constraints before a load commits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, inline

from promptaudit.operators.frames import union_all
from promptaudit.sources.schemas import (
    PARENT_TABLES,
    STAR_TABLES,
    Table,
    required_columns,
    unique_columns,
)
from promptaudit.sources.store import Store

_COLUMNS = list(dict.fromkeys(name for table in STAR_TABLES for name in table.columns))


class ConstraintError(ValueError):
    """Raised when the star schema violates a unique, not-null or foreign key constraint."""


def constraint_violations(star: Store) -> DataFrame:
    """Return the number of violating rows for each star schema constraint.

    Each table is scanned once. Foreign keys share the name of their parent key, so a single
    aggregation by column and value groups all the rows that a constraint needs to compare.
    """
    value_counts = (
        union_all(
            _unpivot_constraint_columns(star.require(table), table)
            for table in STAR_TABLES
        )
        .groupBy("column", "id", "name")
        .agg(
            *(
                count_if(col("table") == i).alias(t.name)
                for i, t in enumerate(STAR_TABLES)
            )
        )
    )
    is_null = "(id is null and name is null)"

    def build_check(table: Table, rule: str, column: str, is_violation: str) -> str:
        row_count = f"if(`column` = {_COLUMNS.index(column)} and {is_violation}, {table.name}, 0)"
        labels = (
            f"'{table.name}' as table_name, '{rule}' as rule, '{column}' as column_name"
        )
        return f"struct({labels}, coalesce(sum({row_count}), 0) as violations)"

    checks = []
    for table in STAR_TABLES:
        is_duplicate = f"not {is_null} and {table.name} > 1"
        checks += [
            build_check(table, "not_null", name, is_null)
            for name in required_columns(table)
        ]
        checks += [
            build_check(table, "unique", name, is_duplicate)
            for name in unique_columns(table)
        ]
        checks += [
            build_check(
                table,
                "foreign_key",
                parent.id_column,
                f"not {is_null} and {parent.name} = 0",
            )
            for parent in PARENT_TABLES[table]
        ]
    return value_counts.selectExpr(f"array({', '.join(checks)}) as checks").select(
        inline("checks")
    )


def verify_star(star: Store) -> None:
    """Validate the star schema and raise `ConstraintError` listing any violated constraints."""
    failed_checks = [
        row for row in constraint_violations(star).collect() if row.violations
    ]
    if failed_checks:
        raise ConstraintError(
            "; ".join(
                f"{row.violations} rows break {row.rule} on {row.table_name}.{row.column_name}"
                for row in failed_checks
            )
        )


def _unpivot_constraint_columns(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot to one row per key value (as `id` or `name`) and per null in a required column."""
    keys = {
        *unique_columns(table),
        *(parent.id_column for parent in PARENT_TABLES[table]),
    }
    stack_rows = []
    for column in required_columns(table):
        is_string = table.columns[column] == "string"
        id_expr = column if column in keys and not is_string else "bigint(null)"
        name_expr = column if column in keys and is_string else "string(null)"
        needs_check = "true" if column in keys else f"{column} is null"
        stack_rows.append(
            f"{_COLUMNS.index(column)}, {id_expr}, {name_expr}, {needs_check}"
        )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) as (`column`, id, name, checked)"
    return df.selectExpr(f"{STAR_TABLES.index(table)} as `table`", stack_expr).filter(
        "checked"
    )


def query_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violation counts for each unique, not-null and foreign key constraint."""
    return constraint_violations(Store(spark, data_dir))
