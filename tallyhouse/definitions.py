"""Reference SQL definitions of the job results, in DuckDB's dialect.

Each package stores them in its ``sql`` directory, one file per result. They specify a job's
expected output without regard to scale, and the tests compare the Spark jobs against them. A
definition references extracts and other definitions by file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def is_defined(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Approximate results and ML models have none."""
    return name in _load_definitions()


def get_definition(name: str) -> str:
    """Return a self-contained query for the result called ``name``."""
    if not is_defined(name):
        raise KeyError(f"There is no SQL definition of {name}.")
    return prepend_definitions(f"SELECT * FROM {name}")


def prepend_definitions(query: str) -> str:
    """Prepend the definitions that ``query`` depends on as CTEs, in dependency order."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in TABLE_REFERENCE_PATTERN.findall(sql):
            if is_defined(name) and name not in dependencies:
                collect_dependencies(_load_definitions()[name])
                dependencies[name] = _load_definitions()[name]

    collect_dependencies(query)
    ctes = [
        f"{name} AS (\n{sql}\n)"
        for name, sql in {**dependencies, "result": query}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


@cache
def _load_definitions() -> dict[str, str]:
    sql_paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in sql_paths}
