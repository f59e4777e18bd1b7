"""Ready-to-run queries: each takes a SparkSession and a data directory and returns a DataFrame.

Results use doubles and bigints, as reporting tools expect; the rest of the library uses exact
decimals for money. Queries that write tables create a new warehouse in the shared folder.

For a query `name`, the constant `NAME_SQL` is an independent reference implementation in DuckDB
SQL, written for simplicity rather than scale. The tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "cleaning",
    "loading",
    "ingestion",
    "merges",
    "audits",
    "revenue",
    "products",
    "categories",
    "suppliers",
    "cross_sell",
    "reports",
    "streams",
    "estimates",
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
