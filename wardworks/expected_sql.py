"""Reference SQL that defines the expected result of each query.

The statements run on DuckDB, over views named after the input tables. They are written for clarity rather
than scale, and the tests compare them with the Spark jobs. A `${name}` placeholder references another file's result.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def expand_subqueries(sql: str) -> str:
    """Replace each `${name}` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{expected_sql(match[1])})", sql)


def expected_sql(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    files = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(files) != 1:
        raise KeyError(f"Expected one statement named {name}, found {len(files)}")
    return expand_subqueries(files[0].read_text(encoding="utf-8"))
