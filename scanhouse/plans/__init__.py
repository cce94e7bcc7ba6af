"""Built-in queries. Each takes a session and a data directory (see :class:`Tables`) and returns a DataFrame.

Where a query can be expressed in plain SQL, ``sql/<query>.sql`` provides a DuckDB reference
implementation that is not designed to scale. The tests compare the Spark result against it.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    "lake",
    "warehouse",
    "streams",
    "reports",
    "quality",
    "network",
    "shipments",
    "predictions",
)


def catalog() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in _PLAN_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(name: str) -> str | None:
    """Load the DuckDB query in ``sql/<name>.sql``, if any, expanding each ``$ref`` to that query as a subquery."""
    sql_file = resources.files(__name__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    template = Template(sql_file.read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_reference_sql(ref)})" for ref in template.get_identifiers()}
    )
