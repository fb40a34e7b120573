"""Reference SQL that defines the expected results of the Spark queries.

Each ``.sql`` file is stored next to the query it describes and is written for DuckDB, over views named after the
source tables. Jobs never run these files; the tests use them to validate the Spark results.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def statement_names() -> set[str]:
    return set(_find_sql_files())


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", sql)


def statement(name: str) -> str:
    """Return the contents of ``<name>.sql`` with all includes expanded."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))
