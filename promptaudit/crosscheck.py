"""Reference SQL for cross-checking query results on a second engine.

Each statement is stored in the `sql/` directory next to its query's code, uses the DuckDB dialect
and references input tables by name. A `${name}` placeholder includes another file as a subquery.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_crosscheck_sql(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    paths = list(_PACKAGE.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one {name}.sql in the library, found {len(paths)}")
    sql = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_crosscheck_sql(match[1])})", sql
    )
