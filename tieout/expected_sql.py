"""DuckDB reference queries for validating job output on small datasets.

Each query is named after its job and stored in a ``sql`` directory next to it. The queries favour
clarity over performance. A directive such as ``-- uses: payments=stored_payments, pairs`` lists
other queries to include as common table expressions (CTEs), optionally under an alias.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def get_expected_sql(job: Callable) -> str | None:
    """Return the reference query for a job with default arguments, or None if it has no SQL equivalent."""
    return build_statement(job.__name__) if job.__name__ in _SQL_PATHS else None


def build_statement(name: str) -> str:
    """Load the named query and recursively include its dependencies as CTEs."""
    body = _SQL_PATHS[name].read_text(encoding="utf-8")
    directives = re.findall(r"^-- uses: (.*)$", body, re.MULTILINE)
    dependencies = [
        entry.strip().split("=")
        for directive in directives
        for entry in directive.split(",")
    ]
    if not dependencies:
        return body
    ctes = ",\n".join(
        f"{entry[0]} AS MATERIALIZED (\n{build_statement(entry[-1])})"
        for entry in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
