"""Reference SQL for the queries, in DuckDB's dialect.

The statements document each result and serve as an independent test oracle; no job runs them. A query's
statement is in `sql/<function name>.sql` next to its module. A `-- uses: a, b` directive lets a statement
reference other statements as tables with those names.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def statement_for(query: Callable) -> str | None:
    """Return self-contained SQL for `query` over the source tables, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_file(path) if path.exists() else None


def expand_dependencies(statement: str) -> str:
    """Prepend the statements named in a `-- uses:` directive as CTEs."""
    uses_match = _USES_PATTERN.search(statement)
    if not uses_match:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{_expand_file(_files()[name])})"
        for name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_USES_PATTERN.sub('', statement)})\n"


def _expand_file(path: Path) -> str:
    return expand_dependencies(path.read_text(encoding="utf-8"))


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
