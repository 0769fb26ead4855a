"""Reference SQL implementations of the queries.

The statements use the DuckDB dialect and read views named after the input tables. They favor clarity over
scalability, and the tests validate the Spark queries against them. Each is stored in the ``sql`` directory next
to its query and may use the shared definitions in ``terms.sql``.
"""

from importlib.resources import files


def load_query_sql(package: str, name: str) -> str:
    """Load the self-contained SQL for a subpackage's query, e.g. ``load_query_sql("reports", "feed_drift")``."""
    return with_shared_definitions(
        (files(f"shelfwright.{package}") / "sql" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
    )


def with_shared_definitions(query: str) -> str:
    """Prepend the shared definitions in ``terms.sql`` to a SQL query."""
    definitions = (files(__name__) / "terms.sql").read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{query})"
