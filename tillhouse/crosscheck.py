"""DuckDB reference queries for cross-checking job output against a second engine.

Each query is a `.sql` file next to the code it verifies. It reads the raw exports as views and may
use the shared definitions, such as `sales` and `valid_events`. To apply those to modified inputs,
a query shadows a view and redeclares them in that scope with `$definitions`. `$changed_exports`
expands to the exports with their change logs applied.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template


def prepend_shared_definitions(statement: str) -> str:
    """Prepend the shared definitions to make a SQL statement self-contained."""
    template = Template(f"$definitions\nSELECT * FROM (\n{statement}\n)")
    return template.substitute(
        definitions=_read_sql("plans/shared_definitions"),
        changed_exports=_read_sql("maintenance/changed_exports"),
    )


def crosscheck_sql(name: str) -> str:
    """Load a SQL file such as `analytics/sales_cube` as a self-contained statement."""
    return prepend_shared_definitions(_read_sql(name))


def _read_sql(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
