"""Loader for the ``.sql`` files next to the jobs, each a DuckDB reference query for one result.

The queries are written independently of the Spark code and kept as simple as possible. The
tests check that both return the same rows. A query can read raw tables by name, as well as the
results of the files listed on its ``-- uses:`` line. It can also invoke a SQL file from the
``functions`` package as a macro, using ``{name:argument}``.
"""

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_PATTERN = re.compile(r"\{([a-z_]+):([^{}]+)\}")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _ROOT.rglob("*.sql")
    }


def _expand_macro(call: re.Match) -> str:
    name, argument = call.groups()
    return f"({_load_sql_files()[name].replace('$1', argument)})"


def resolve_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies of ``name`` in topological order."""
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            step for dep in direct_deps for step in (*resolve_dependencies(dep), dep)
        )
    )


def body(name: str) -> str:
    """Return the query with its macros expanded. Its dependencies must exist as tables."""
    return _MACRO_PATTERN.sub(_expand_macro, _load_sql_files()[name])


def render_statement(name: str) -> str:
    """Return the query with its dependencies as CTEs, ready to run against the raw tables."""
    ctes = (
        f"{step} AS MATERIALIZED (\n{body(step)})"
        for step in (*resolve_dependencies(name), name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
