"""Pre-load validation of CSV exports: primary key, unique and not-null constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from promptaudit.operators.frames import union_all
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.sources.csv_files import read_export
from promptaudit.sources.csv_lines import (
    get_cell,
    try_cast_cell,
    get_well_formed_records,
)
from promptaudit.sources.schemas import (
    DEPARTMENTS,
    STAR_TABLES,
    Table,
    required_columns,
)
from promptaudit.sources.scratch import materialize


def _get_cell_by_name(table: Table, column: str) -> Column:
    return get_cell(list(table.columns).index(column))


def pk_violations(lines: DataFrame) -> DataFrame:
    """Return records whose primary key is null or duplicated after casting to bigint.

    Every occurrence of a duplicate key is reported, including the first.
    """
    # The primary key is the first column of every star schema table.
    key = try_cast_cell(get_cell(0), "bigint").alias("key_value")
    keys = materialize(
        get_well_formed_records(lines).select("line_id", "target_table", key)
    )
    non_null_keys = keys.filter(isnotnull("key_value"))
    key_counts = non_null_keys.groupBy("target_table", "key_value").agg(
        count("*").alias("copies")
    )
    duplicates = non_null_keys.join(
        broadcast_if_small(key_counts.filter(col("copies") > 1)),
        ["target_table", "key_value"],
    )
    violations = duplicates.unionByName(
        keys.filter(isnull("key_value")), allowMissingColumns=True
    )
    problem = when(isnull("key_value"), "missing").otherwise("repeated")
    return violations.select(
        "line_id", "target_table", problem.alias("problem"), "key_value", "copies"
    )


def unique_violations(lines: DataFrame) -> DataFrame:
    """Return department names that appear in more than one record."""
    departments = get_well_formed_records(lines, [DEPARTMENTS]).select(
        "line_id",
        try_cast_cell(_get_cell_by_name(DEPARTMENTS, "department_id"), "bigint").alias(
            "department_id"
        ),
        _get_cell_by_name(DEPARTMENTS, "department_name").alias("department_name"),
    )
    return (
        departments.filter(isnotnull("department_name"))
        .groupBy("department_name")
        .agg(
            count("*").alias("record_count"),
            count_distinct("department_id").alias("distinct_ids"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(col("record_count") > 1)
    )


def null_violations(lines: DataFrame) -> DataFrame:
    """Return required cells that are empty or cannot be cast to their column type."""
    well_formed = get_well_formed_records(lines)

    def check_required_columns(table: Table) -> DataFrame:
        failure_exprs = [
            when(
                try_cast_cell(
                    _get_cell_by_name(table, name), table.columns[name]
                ).isNull(),
                struct(
                    lit(name).alias("name"),
                    _get_cell_by_name(table, name).alias("text"),
                ),
            )
            for name in required_columns(table)
        ]
        table_records = well_formed.filter(col("target_table") == table.name)
        return table_records.select(
            "line_id", "target_table", explode(array(*failure_exprs)).alias("failure")
        )

    return (
        union_all(map(check_required_columns, STAR_TABLES))
        .filter(isnotnull("failure"))
        .select(
            "line_id",
            "target_table",
            col("failure.name").alias("column_name"),
            when(isnull("failure.text"), "empty").otherwise("invalid").alias("problem"),
            col("failure.text").alias("cell_text"),
        )
    )


def query_pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exported records with a missing or duplicate primary key."""
    return pk_violations(read_export(spark, data_dir))


def query_unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate department names in an export."""
    return unique_violations(read_export(spark, data_dir))


def query_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required cells in an export that are empty or invalid."""
    return null_violations(read_export(spark, data_dir))
