"""Reference SQL for the named queries, as plain DuckDB-dialect text.

Each `sql/<query>.sql` states what the query of the same name returns over
tables registered under their own names (invoice_lines, invoice_lines_raw,
sheet_rows, campaign_windows). The test suite runs them in DuckDB next to the
Spark queries and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query `name`."""
    return resources.files("basketry.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("basketry.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
