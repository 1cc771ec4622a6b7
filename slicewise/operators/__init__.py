"""DataFrame-to-DataFrame jobs of the delivery service, grouped by subject.

Beside the modules lie ``<query>.sql`` files: the same reports written as DuckDB SQL over the
raw feeds (registered as views under their feed names). They are an independent second
implementation that the tests compare the Spark jobs with.
"""

from __future__ import annotations

from importlib import resources

from slicewise.operators import (
    arrivals,
    cleaning,
    couriers,
    erasure,
    facts,
    habits,
    ingredients,
    loyalty,
    orders,
    payroll,
    ratings,
    shifts,
    summaries,
    unusual,
)

__all__ = ["arrivals", "cleaning", "couriers", "duckdb_sql", "duckdb_sql_names", "erasure", "facts",
           "habits", "ingredients", "loyalty", "orders", "payroll", "ratings", "shifts",
           "summaries", "unusual"]

_CLEANED_VIEWS = "cleaned_views.sql"


def duckdb_sql_names() -> list[str]:
    """Names of the reports that have a DuckDB version."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files
                  if f.name.endswith(".sql") and f.name != _CLEANED_VIEWS)


def duckdb_sql(name: str) -> str:
    """The DuckDB version of a report as one statement.

    Report files may use the cleaned relations ``lines``, ``deliveries`` and ``recipes``; their
    definitions (``cleaned_views.sql``, a WITH list) are put in front of the report's own
    statement, whose leading WITH, if any, continues that list.
    """
    package = resources.files(__name__)
    prefix = package.joinpath(_CLEANED_VIEWS).read_text().strip()
    body = package.joinpath(f"{name}.sql").read_text().strip().rstrip(";")
    if body[:4].upper() == "WITH":
        return f"{prefix},\n{body[4:].lstrip()}"
    return f"{prefix}\n{body}"
