"""Ad hoc queries: run a library query by name, or custom SQL against the star schema."""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from promptaudit.sources.schemas import STAR_TABLES
from promptaudit.sources.store import read_tables

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "intake learning plans rawlog reports star streaming validation".split()
)


def discover_queries() -> dict[str, Query]:
    """Return every `query_<name>(spark, data_dir)` function for the audit tables, keyed by `<name>`."""
    packages = (import_module(f"promptaudit.{name}") for name in QUERY_PACKAGES)
    return {
        name.removeprefix("query_"): query_fn
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, query_fn in vars(import_module(module.name)).items()
        if name.startswith("query_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run the named library query on the tables in `data_dir`, without modifying that folder."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name}; there are {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


def run_sql_file(spark: SparkSession, sql_file: str, star_dir: str) -> DataFrame:
    """Run the Spark SQL statement in a file, with the four star schema tables as temp views."""
    statement = Path(sql_file).read_text(encoding="utf-8")
    for table, df in zip(STAR_TABLES, read_tables(spark, star_dir, *STAR_TABLES)):
        df.createOrReplaceTempView(table.name)
    return spark.sql(statement)
