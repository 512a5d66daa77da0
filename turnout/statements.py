"""Reference DuckDB SQL that defines the expected results of the named queries.

Each statement is in the ``sql`` directory next to its query and reads a data directory's tables as
views. The tests compare the Spark jobs against these statements. A ``${name}`` placeholder expands
to the SQL file of that name, so statements can share definitions.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL statement."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the SQL for ``name``, expanding placeholders recursively."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql(match[1]), sql)
