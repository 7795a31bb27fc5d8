"""Reference DuckDB SQL used to cross-check query results in tests.

Each statement is a file in the ``sql`` directory of its query's package. A ``{{name}}``
placeholder expands to the statement of that name, so shared definitions are written once.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parents[1].glob("*/sql/*.sql")}


def has_cross_check(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_cross_check_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders into subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_cross_check_sql(match[1])})", sql
    )
