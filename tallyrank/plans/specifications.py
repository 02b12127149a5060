"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each file in ``sql/`` is one SELECT over the input tables. It may declare dependencies on other
files with a first-line directive such as ``-- uses: pages, edges``.
"""

import re
from importlib.resources import files

_SQL_DIR = files("tallyrank.plans") / "sql"
_USES_DIRECTIVE = "-- uses:"

# DuckDB's lower() lacks Unicode's rules for the dotted capital I and the final sigma, so the SQL
# files use a unicode_lower() macro that expands to this expression.
_UNICODE_LOWER = r"lower(regexp_replace(replace({}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def exists(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load(name: str) -> str:
    """Load the complete SQL statement for a query, including its dependencies."""
    return expand_ctes(_read_sql(name))


def expand_ctes(query: str) -> str:
    """Prepend a query's transitive dependencies as common table expressions."""
    dependencies = _collect_dependencies(query, {})
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _collect_dependencies(query: str, dependencies: dict[str, str]) -> dict[str, str]:
    header = query.partition("\n")[0]
    names = (
        header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    for name in names:
        if name not in dependencies:
            sql = _read_sql(name)
            _collect_dependencies(sql, dependencies)
            dependencies[name] = sql
    return dependencies


def _read_sql(name: str) -> str:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"unicode_lower\(([\w.]+)\)", lambda match: _UNICODE_LOWER.format(match[1]), sql
    )
