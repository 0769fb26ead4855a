"""Build, refresh and inspect product catalogs on Apache Spark."""

__version__ = "0.1.0"
