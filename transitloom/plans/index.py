"""Look up predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "archives",
    "history",
    "service",
    "stops",
    "live",
    "lines",
    "punctuality",
    "streams",
)

_USES_PREFIX = "-- uses:"


def queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in `AREAS` order."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_sql_files() -> dict[str, Path]:
    """Return the `.sql` files keyed by name. Each defines a reference query or a shared CTE."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def build_sql_statement(name: str) -> str:
    """Build a DuckDB statement for the named file, with its `-- uses:` dependencies as CTEs."""
    files, ctes = list_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split():
                    add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
