"""Upsert role changes, department changes and new users from a CSV export into the dimension."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, max_by, struct, when

from promptaudit.session import run_concurrently
from promptaudit.sources.csv_files import read_export
from promptaudit.sources.csv_lines import REJECTED_LINES, bind_lines, typed_lines
from promptaudit.sources.schemas import DEPARTMENTS, USERS
from promptaudit.sources.scratch import materialize, new_folder
from promptaudit.sources.store import Store, copy_tables
from promptaudit.star.csv_load import filter_accepted, mark_orphans, rejected

REJECTED_USER_LINES = replace(REJECTED_LINES, name="rejected_user_lines")


def merge_users(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the merged user dimension with a `merge_result` for each user.

    The latest update for a user overwrites the entire row. Users are never deleted.
    """
    attributes = struct("username", "department_id", "user_role")
    latest = updates.groupBy("user_id").agg(max_by(attributes, "line_id").alias("new"))
    result = (
        when(isnull("old"), "inserted")
        .when(col("new") != col("old"), "updated")
        .otherwise("unchanged")
    )
    return (
        users.select("user_id", attributes.alias("old"))
        .join(latest, "user_id", "full")
        .select(
            "user_id", coalesce("new", "old").alias("row"), result.alias("merge_result")
        )
        .select("user_id", "row.*", "merge_result")
    )


def upsert_users(spark: SparkSession, export_dir: str, star_dir: str) -> DataFrame:
    """Upsert the exported users into the star schema and quarantine invalid lines."""
    star = Store(spark, star_dir)
    typed = materialize(
        typed_lines(bind_lines(read_export(spark, export_dir), [USERS]), USERS)
    )
    fk_checked = mark_orphans(
        filter_accepted(typed), {DEPARTMENTS: star.require(DEPARTMENTS)}
    )
    merged = materialize(merge_users(star.read(USERS), filter_accepted(fk_checked)))
    invalid = rejected(typed).unionByName(rejected(fk_checked))
    run_concurrently(
        spark,
        [
            partial(star.replace, USERS, merged),
            partial(star.replace, REJECTED_USER_LINES, invalid),
        ],
    )
    star.commit()
    return merged


def query_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export in `data_dir` into a copy of that directory's dimension tables."""
    star_dir = new_folder(spark, "star")
    copy_tables(spark, data_dir, star_dir, (DEPARTMENTS, USERS))
    return upsert_users(spark, data_dir, star_dir)
