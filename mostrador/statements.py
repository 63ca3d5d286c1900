"""DuckDB reference queries that define each job's expected output independently of the Spark code.

Queries are stored in each package's ``sql`` folder and reference a data folder's tables by name. Use
``@name`` to include another query as a subquery, or ``@name(table=other)`` to also substitute a table.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\(([^)]*)\))?")

STATEMENT_NAMES = frozenset(_SQL_FILES)


def statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    return _INCLUDE_PATTERN.sub(
        _expand_include, _SQL_FILES[name].read_text(encoding="utf-8")
    )


def _expand_include(include: re.Match) -> str:
    sql = statement(include[1])
    for table, replacement in re.findall(r"(\w+)=(\w+)", include[2] or ""):
        sql = re.sub(rf"\b{table}\b", replacement, sql)
    return f"(\n{sql})"
