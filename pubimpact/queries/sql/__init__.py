"""DuckDB SQL reference implementations of the queries over tabular input, used to verify Spark results.

Each `<query>.sql` references the input tables by name. A `{step}` placeholder at the start of a
line expands to the common table expressions in `steps/<step>.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_STEP_PLACEHOLDER = re.compile(r"^\{(\w+)}", re.MULTILINE)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def render_sql(name: str) -> str:
    """Return a query's SQL with its step placeholders expanded recursively."""
    template = files(__name__).joinpath(f"{name}.sql").read_text("utf-8").rstrip()
    return _STEP_PLACEHOLDER.sub(
        lambda match: render_sql(f"steps/{match[1]}"), template
    )
