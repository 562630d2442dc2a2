"""Reference SQL statements that define the expected query results.

Most queries have a ``.sql`` file of the same name next to them, containing a plain, single-node DuckDB
statement over the tables of an extract. The tests validate each Spark job against its statement.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``{{ other }}`` include as a subquery."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
