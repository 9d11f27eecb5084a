"""Expected-result SQL (DuckDB dialect) stating what some of the reports return.

Each ``sql/<name>.sql`` file computes the report of the same name straight
from the landed tables, registered as views under their table names.  The
tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    folder = resources.files("wikistow.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
