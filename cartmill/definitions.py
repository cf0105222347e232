"""Reference SQL that specifies each job's expected output.

A job's reference query is stored next to its code, in ``sql/<job>.sql``. It targets DuckDB and
favours clarity over scalability, and the tests compare the job's output against it. Queries may
read from the shared relations in ``plans/sql/shared``, such as ``sales``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

# In dependency order: each relation reads only from base tables and earlier relations.
SHARED_RELATIONS = (
    "sales",
    "product_pairs",
    "product_entries",
    "accepted_customers",
    "accepted_products",
    "accepted_corrections",
    "accepted_orders",
    "accepted_lines",
    "accepted_reviews",
    "accepted_notices",
)


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL as one statement, or None if SQL cannot express its result."""
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := files(package) / "sql" / f"{job.__name__}.sql").is_file()
    ):
        return None
    query = sql_file.read_text(encoding="utf-8")
    ctes: list[str] = []
    for name in reversed(SHARED_RELATIONS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            cte_file = files("cartmill.plans") / "sql" / "shared" / f"{name}.sql"
            ctes.insert(0, f"{name} AS (\n{cte_file.read_text(encoding='utf-8')})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
