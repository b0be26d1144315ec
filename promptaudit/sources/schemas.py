"""Explicit schemas for all input tables. Schemas are never inferred from files."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from promptaudit.functions.money import MONEY_TYPE


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their Spark SQL types, and primary key.

    In an `upserted` table, a newer row replaces the row with the same key, or deletes it if the SQL
    predicate `deleted_when` is true. For data skipping and partition pruning, files are sorted on
    the `sorted_by` column and partitioned by the date of the `dated_by` timestamp column.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    upserted: bool = False
    deleted_when: str | None = None
    sorted_by: str | None = None
    dated_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def id_column(self) -> str:
        """The primary key column. Requires a single-column key."""
        (column,) = self.key
        return column

    def narrowed(self, name: str, *columns: str) -> "Table":
        """Return a new table definition with this table's key and the given columns."""
        selected_columns = {
            column: self.columns[column] for column in (*self.key, *columns)
        }
        return Table(name, selected_columns, self.key, sorted_by=self.sorted_by)

    def only(self, *columns: str) -> "Table":
        """Return a projection of this table that reads only its key and the given columns."""
        return replace(self, columns=self.narrowed(self.name, *columns).columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"cast({name} as {dtype}) as {name}"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls = ", ".join(
            f"cast(null as {dtype}) as {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"select {nulls} limit 0")


PROMPT_REQUESTS = Table(
    "prompt_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "user_id": "string",
        "department": "string",
        "use_case": "string",
        "message": "string",
    },
    key=("request_id",),
    sorted_by="request_id",
)

MODEL_REPLIES = Table(
    "model_replies",
    {
        "reply_id": "bigint",
        "request_id": "bigint",
        "replied_at": "timestamp_ntz",
        "ai_response": "string",
        "input_tokens": "bigint",
        "output_tokens": "bigint",
    },
    key=("reply_id",),
)

PROMPT_REVIEWS = Table(
    "prompt_reviews",
    {
        "review_id": "bigint",
        "request_id": "bigint",
        "reviewer": "string",
        "reviewed_at": "timestamp_ntz",
        "has_pii": "boolean",
    },
    key=("review_id",),
)

REQUEST_LOGS = Table(
    "request_logs",
    {
        "id": "bigint",
        "log_timestamp": "string",
        "user_id": "string",
        "department": "string",
        "use_case": "string",
        "original_input": "string",
        "pii_detected": "string",
        "pii_count": "bigint",
        "log_action": "string",
        "input_tokens": "bigint",
        "output_tokens": "bigint",
        "total_tokens": "bigint",
        "cost_usd": MONEY_TYPE,
        "ai_response": "string",
    },
    key=("id",),
    sorted_by="id",
)

DEPARTMENTS = Table(
    "departments",
    {"department_id": "bigint", "department_name": "string", "cost_center": "string"},
    key=("department_id",),
)

USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "username": "string",
        "department_id": "bigint",
        "user_role": "string",
    },
    key=("user_id",),
)

AUDIT_EVENTS = Table(
    "audit_events",
    {
        "event_id": "bigint",
        "event_timestamp": "timestamp_ntz",
        "user_id": "bigint",
        "department_id": "bigint",
        "pii_detected": "int",
        "routing_decision": "string",
        "prompt_tokens": "bigint",
        "response_tokens": "bigint",
        "cost_usd": MONEY_TYPE,
    },
    key=("event_id",),
    sorted_by="event_id",
    dated_by="event_timestamp",
)

PII_EVENTS = Table(
    "pii_events",
    {
        "pii_event_id": "bigint",
        "event_id": "bigint",
        "pii_type": "string",
        "matched_text": "string",
    },
    key=("pii_event_id",),
)

CSV_LINES = Table(
    "csv_lines",
    {
        "line_id": "bigint",
        "target_table": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    key=("line_id",),
)

# Star schema tables in dependency order. Foreign keys share the name of the parent's primary key.
STAR_TABLES = (DEPARTMENTS, USERS, AUDIT_EVENTS, PII_EVENTS)
PARENT_TABLES = {
    DEPARTMENTS: (),
    USERS: (DEPARTMENTS,),
    AUDIT_EVENTS: (USERS, DEPARTMENTS),
    PII_EVENTS: (AUDIT_EVENTS,),
}


def required_columns(table: Table) -> list[str]:
    """Return the non-nullable columns of a star schema table."""
    return [name for name in table.columns if name != "matched_text"]


def unique_columns(table: Table) -> list[str]:
    """Return the columns of a star schema table that each have a unique constraint."""
    return (
        [table.id_column, "department_name"]
        if table is DEPARTMENTS
        else [table.id_column]
    )
