"""Quote and escape SQL identifiers and literals.

Wide expressions in this library are written as SQL strings, which reach the JVM in one Py4J call instead of
several calls per node. All user input goes through these helpers first.
"""

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote an arbitrary column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Quote column names as a comma-separated list of SQL identifiers."""
    return ", ".join(map(quote, names))


def literal(text: str) -> str:
    """Quote a string as an SQL literal. ``$`` is also escaped to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
