"""Exceptions that abort a job. In every case the catalog is left unchanged."""

from collections.abc import Iterable, Mapping


def _format_counts(counts: Mapping[str, int]) -> str:
    return ", ".join(f"{name}: {count}" for name, count in counts.items())


class CatalogError(Exception):
    """Base class for this library's errors."""


class MissingColumnsError(CatalogError):
    """The input is missing required columns."""

    def __init__(self, names: Iterable[str]):
        self.names = tuple(names)
        super().__init__(f"the input has no column {', '.join(map(repr, self.names))}")


class NoInputFilesError(MissingColumnsError):
    """The input path has no file with a header, and so no columns. The feed is treated as missing, not empty."""

    def __init__(self, location: object, names: Iterable[str]):
        super().__init__(names)
        self.args = (f"there is no CSV file with a header at {location}",)


class FeedValidationError(CatalogError):
    """Rows failed validation during a strict refresh. ``report`` is the Parquet folder that lists them."""

    def __init__(self, bad_rows: int, reasons: Mapping[str, int], report: str):
        self.bad_rows = bad_rows
        self.reasons = dict(reasons)
        self.report = report
        super().__init__(
            f"the feed has {bad_rows} bad rows ({_format_counts(reasons)}); they are listed in {report}"
        )


class IncompleteProductsError(CatalogError):
    """The new catalog would contain products with a null id, title or image URI."""

    def __init__(self, problems: Mapping[str, int]):
        self.problems = dict(problems)
        super().__init__(f"required fields are null ({_format_counts(problems)})")


class MassDelistingError(CatalogError):
    """The feed omits so many in-stock products that it is probably incomplete."""

    def __init__(self, delisted_count: int, in_stock_count: int):
        self.delisted = delisted_count
        self.on_sale = in_stock_count
        super().__init__(
            f"the feed would delist {delisted_count} of the {in_stock_count} products in stock"
        )


class ConcurrentCommitError(CatalogError):
    """Another job committed first, so this job's changes are based on a stale version."""


class VersionNotFoundError(CatalogError):
    """The requested version does not exist in the store."""
