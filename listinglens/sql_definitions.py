"""Reference DuckDB queries that define each job's expected output for tests.

Each definition is a ``sql/<name>.sql`` file next to its job. It is deliberately naive, using the
cross joins and self-joins that the job avoids, and may select from the input tables, the CTEs in
``common_terms.sql`` and other definitions. Dates and forms match those in ``presets``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
_COMMON_CTES_PATH = _SQL_FILES.pop("common_terms")


def names() -> list[str]:
    return sorted(_SQL_FILES)


def definition(name: str) -> str:
    """Return a self-contained query over views named after the input tables."""
    return with_common_ctes(_with_dependencies(name))


def with_common_ctes(query: str) -> str:
    return f"WITH\n{_COMMON_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def _with_dependencies(name: str) -> str:
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = sorted(
        set(re.findall(r"(?:FROM|JOIN) (\w+)", query)) & _SQL_FILES.keys()
    )
    if not dependencies:
        return query
    ctes = ", ".join(
        f"{dependency} AS (\n{_with_dependencies(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes} SELECT * FROM (\n{query})\n"
