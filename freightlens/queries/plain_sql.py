"""Reference implementations of the queries in DuckDB SQL.

The statements compute every join in full and are not designed to scale. They serve as a readable
specification of each report and an independent correctness check. A ``{name}`` placeholder expands
to the statement of that name. Averages are cast to ten decimal places before rounding, so that
floating-point error cannot change how ties are rounded.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load_sql(name: str) -> str:
    """Load and expand the named SQL statement, which expects views named after the tables."""
    return expand_subqueries((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    return re.sub(r"\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", statement)
