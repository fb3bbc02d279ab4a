"""DuckDB reference statements that express each job's output in plain SQL.

Each is stored next to its job in a `.sql` file of the same name. A statement can query other
statements as tables by declaring them as dependencies on a line that starts with `-- uses:`.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build the statement with its transitive dependencies prepended as CTEs."""
    sql_by_name = _load_sql_files()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [
        transitive_dep
        for dep in direct_deps
        for transitive_dep in _resolve_dependencies(dep)
    ] + [name]


@cache
def _load_sql_files() -> dict[str, str]:
    package_dir = Path(__file__).parents[1]
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in package_dir.rglob("*.sql")
    }
