"""DuckDB reference SQL for the exact corpus queries, written against views named after the input tables."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the SQL for the named query."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
