"""Directory-based storage for Parquet tables, with atomic multi-table commits.

Every job takes *directories* as its inputs and outputs. A table in a directory is either plain
Parquet, stored as `<table>.parquet`, or written by numbered loads:

    users/load=00000001/    users/load=00000002/    _loads/00000002.json

A load writes its own subdirectories (parts), then a small JSON commit file that lists each table's
parts and the job's watermarks (`marks`), such as the highest id loaded. Readers use the latest
commit file, so an interrupted load is never visible and its rerun overwrites it. A directory
supports only one writer at a time.

Each row is stored with its load number, so downstream jobs can read a table incrementally.
"""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, zeroifnull

from promptaudit.operators.frames import union_all
from promptaudit.session import run_concurrently
from promptaudit.sources import files
from promptaudit.sources.schemas import Table

# Tiered compaction: this many parts of one tier are merged into a single part of the next tier.
PARTS_PER_MERGE = 32

COMMITS_DIR = "_loads"

# Metadata columns also available to `where` predicates. Plain Parquet rows have no load number.
LOAD_NO = "load_no"
DAY = "day"


class Store:
    """The tables in one directory. Writes are visible only to this instance until `commit`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        last_commit = self._last_commit()
        state = (
            files.read_json(spark, self._commit_file(last_commit))
            if last_commit
            else {}
        )
        self.load_no: int = last_commit + 1
        self.marks: dict[str, Any] = state.get("marks", {})
        self._parts: dict[str, list[str]] = state.get("parts", {})
        self._identity: str = state.get("identity") or uuid.uuid4().hex

    @property
    def follower_mark(self) -> str:
        """The watermark key under which a downstream store records the last load read from here."""
        return f"last_load_of_{self._identity}"

    def has_loads(self, table: Table) -> bool:
        """Return whether the table is written by loads, rather than plain Parquet or missing."""
        return table.name in self._parts

    def parts(self, table: Table) -> list[str]:
        """Return the subdirectories that hold the table's current rows."""
        if self.has_loads(table):
            return self._parts[table.name]
        plain_part = f"{table.name}.parquet"
        return (
            [plain_part]
            if files.exists(self.spark, f"{self.folder}/{plain_part}")
            else []
        )

    def require(self, table: Table, where: Column | None = None) -> DataFrame:
        """Like `read`, but raise if the table was never written."""
        if not self.parts(table):
            raise FileNotFoundError(f"there is no table {table.name} in {self.folder}")
        return self.read(table, where)

    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it was never written.

        `where` is pushed down to the file scan, and a predicate on DAY prunes partitions. On an
        upserted table it must not match an old version of a row while excluding a newer one; any
        predicate on the key is safe.
        """
        parts = self.parts(table)
        rows = self._scan(table, parts, where) if parts else table.empty(self.spark)
        if table.deleted_when:
            rows = rows.filter(~expr(table.deleted_when))
        return rows.select(*table.columns)

    def read_loads(self, table: Table, first: int, last: int) -> DataFrame:
        """Read the rows appended by loads `first` through `last`, without scanning older parts.

        Plain Parquet rows are treated as load 0.
        """
        load_no_by_part = {
            part: int(part.partition("=")[2][:8] or 0) for part in self.parts(table)
        }
        parts = [part for part, load_no in load_no_by_part.items() if load_no >= first]
        if not parts:
            return table.empty(self.spark)
        load_col = col(LOAD_NO) if first else zeroifnull(LOAD_NO)
        return self._scan(table, parts, load_col.between(first, last)).select(
            *table.columns
        )

    def last_day(self, table: Table) -> date | None:
        """Return the table's latest partition date, without opening any data files."""
        patterns = (f"{self.folder}/{part}/{DAY}=[0-9]*" for part in self.parts(table))
        day_dirs = filter(
            None, (files.last_match(self.spark, pattern) for pattern in patterns)
        )
        return max(
            (date.fromisoformat(path.rpartition("=")[2]) for path in day_dirs),
            default=None,
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to the table, at most once per load, and return them as stored."""
        self._merge_newest_parts(table)
        return self._write_load(table, rows, keep=self.parts(table))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`, at most once per load, and return them as stored."""
        return self._write_load(table, rows, keep=[])

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert by key, writing only the given rows, and return them as stored."""
        if not table.upserted:
            raise ValueError(f"{table.name} is not declared as an upserted table")
        return self.append(table, rows)

    def remove(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows that match `keys`, rewriting only the affected parts."""

        def join_with_keys(parts: list[str], how: str) -> DataFrame:
            return self._scan(table, parts).join(keys, keys.columns, how)

        parts = self.parts(table)
        affected = [
            part for part in parts if not join_with_keys([part], "left_semi").isEmpty()
        ]
        if affected:
            unaffected = [part for part in parts if part not in affected]
            suffix = (
                "-merged" * max(part.count("-merged") for part in affected) + "-rest"
            )
            self._write(
                table, join_with_keys(affected, "left_anti"), unaffected, suffix
            )

    def start_over(self, *tables: Table) -> None:
        """Begin a full refresh: truncate these tables and clear all watermarks in this load."""
        self._parts.update({table.name: [] for table in tables})
        self.marks = {}

    def commit(self) -> None:
        """Publish everything written since the last commit, together with `marks`."""
        state = {"identity": self._identity, "parts": self._parts, "marks": self.marks}
        files.create_json(self.spark, self._commit_file(self.load_no), state)
        self.load_no += 1

    def _commit_file(self, load_no: int) -> str:
        return f"{self.folder}/{COMMITS_DIR}/{load_no:08d}.json"

    def _last_commit(self) -> int:
        """Binary-search for the latest commit. Numbers are contiguous, so no listing is needed."""
        low, high = 0, 1
        while files.exists(self.spark, self._commit_file(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self._commit_file(mid)):
                low = mid
            else:
                high = mid
        return low

    def _merge_newest_parts(self, table: Table) -> None:
        """Compact recent parts to keep listing fast under frequent loads without a full rewrite."""
        parts = self.parts(table)
        older_parts = parts[:-PARTS_PER_MERGE]
        recent_parts = parts[-PARTS_PER_MERGE:]
        tiers = {
            part.count("-merged") if "=" in part else None for part in recent_parts
        }
        if len(recent_parts) == PARTS_PER_MERGE and len(tiers) == 1:
            rows = self._scan(table, recent_parts)
            if table.sorted_by and not table.dated_by:
                rows = rows.repartitionByRange(table.sorted_by)
            self._write(table, rows, older_parts, suffix="-merged" * (tiers.pop() + 1))
            self._merge_newest_parts(table)

    def _write_load(self, table: Table, rows: DataFrame, keep: list[str]) -> DataFrame:
        with_load_no = table.conform(rows).withColumn(LOAD_NO, lit(self.load_no))
        return self._scan(table, [self._write(table, with_load_no, keep)]).select(
            *table.columns
        )

    def _write(
        self, table: Table, rows: DataFrame, keep: list[str], suffix: str = ""
    ) -> str:
        part = f"{table.name}/load={self.load_no:08d}{suffix}"
        if part in self._parts.get(table.name, ()):
            raise RuntimeError(
                f"{table.name} was already written in this load; commit first"
            )
        partition_cols = [DAY] if table.dated_by else []
        if table.dated_by:
            # Rebalance to split skewed days and coalesce scattered late-arriving rows.
            rows = rows.withColumn(DAY, col(table.dated_by).cast("date")).hint(
                "rebalance", DAY
            )
        if table.sorted_by:
            rows = rows.sortWithinPartitions(*partition_cols, table.sorted_by)
        rows.write.mode("overwrite").partitionBy(partition_cols).parquet(
            f"{self.folder}/{part}"
        )
        self._parts[table.name] = [*keep, part]
        return part

    def _scan(
        self, table: Table, parts: list[str], where: Column | None = None
    ) -> DataFrame:
        """Read the latest version of each row with its load number, including soft-deleted rows."""
        plain_part = f"{table.name}.parquet"
        load_paths = [f"{self.folder}/{part}" for part in parts if part != plain_part]
        physical_table = Table(table.name, {**table.columns, LOAD_NO: "int"})
        schema, scans = physical_table.ddl, []
        if plain_part in parts:
            rows = self.spark.read.schema(schema).parquet(f"{self.folder}/{plain_part}")
            partition_exprs = (
                {DAY: col(table.dated_by).cast("date")} if table.dated_by else {}
            )
            scans.append(rows.withColumns(partition_exprs))
        if load_paths:
            reader = self.spark.read.schema(
                f"{schema}, {DAY} date" if table.dated_by else schema
            )
            reader = reader.option("basePath", f"{self.folder}/{table.name}")
            scans.append(reader.parquet(*load_paths).drop("load"))
        rows = union_all(scans)
        if where is not None:
            rows = rows.filter(where)
        if table.upserted and len(parts) > 1:
            value_cols = [
                name for name in physical_table.columns if name not in table.key
            ]
            rows = rows.groupBy(*table.key).agg(
                *(max_by(c, LOAD_NO).alias(c) for c in value_cols)
            )
        return rows.select(*physical_table.columns)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table with its declared schema, raising if it is missing."""
    return Store(spark, folder).require(table)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a consistent snapshot of the directory."""
    store = Store(spark, folder)
    return [store.require(table) for table in tables]


def copy_tables(
    spark: SparkSession, source: str, target: str, tables: Sequence[Table]
) -> None:
    """Copy tables from `source` to `target`, overwriting tables with the same name."""
    store = Store(spark, target)
    store.start_over(*tables)
    source_dfs = read_tables(spark, source, *tables)
    run_concurrently(
        spark, [partial(store.replace, *pair) for pair in zip(tables, source_dfs)]
    )
    store.commit()


def publish(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite `location` with the rows as plain Parquet and return them as stored."""
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
