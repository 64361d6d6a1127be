"""Reference DuckDB SQL used to independently verify the results of the Spark queries.

A query ``name`` may have a ``name.sql`` file next to its module. A ``-- uses: a/b`` directive in
that file includes ``a/b.sql`` as a CTE named ``b``, or ``c`` if the line ends in ``as c``.
Dependencies are resolved from the parent of the query's package first, then the library root.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _resolve_dependencies(path: Path) -> dict[str, str]:
    """Return a SQL file's transitive dependencies by CTE name, in topological order."""
    statements = {}
    dependencies = re.findall(
        r"^-- uses: (\S+)(?: as (\w+))?$", path.read_text("utf-8"), re.MULTILINE
    )
    for name, alias in dependencies:
        local_path = path.parents[1] / f"{name}.sql"
        dep_path = local_path if local_path.exists() else _PACKAGE_DIR / f"{name}.sql"
        statements |= _resolve_dependencies(dep_path) | {
            alias or dep_path.stem: dep_path.read_text("utf-8")
        }
    return statements


def get_query_sql(query: Callable) -> str | None:
    """Return a self-contained SQL statement for the query, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    sql = path.read_text("utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{statement})"
        for name, statement in _resolve_dependencies(path).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
