"""Versioned storage for a catalog and its rejected rows."""

from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from shelfwright.errors import CatalogError, IncompleteProductsError
from shelfwright.functions.quoting import quote, quote_all
from shelfwright.functions.records import required_field_rules
from shelfwright.functions.rules import count_rule_matches
from shelfwright.schema import CATALOG_FIELDS, CATALOG_SCHEMA, LONG, STRING, struct_type
from shelfwright.sources.files import Folder
from shelfwright.sources.store import Store, Table, Version, create_empty_df
from shelfwright.sources.tables import TABLE_SCHEMAS

# Names of the store's tables.
CATALOG_TABLE = "catalog"
QUARANTINE_TABLE = "quarantine"
KEYLESS_TABLE = "keyless"

# Per-product lineage recorded by replay and streaming jobs: the first and last feed with a valid row, and the line
# number and quantity of the source row. The quantity lets a late-arriving row undo a delisting.
LINEAGE_SCHEMA = struct_type(
    first_feed=DateType(), last_feed=DateType(), line_no=LONG, feed_quantity=LONG
)
AUDIT_SCHEMA = StructType(
    [
        *struct_type(action=STRING, previous_availability=STRING, source_file=STRING),
        *LINEAGE_SCHEMA,
    ]
)

OVERVIEW_COLUMNS = (
    "id",
    "title",
    "categories",
    "priceInfo.price",
    "availability",
    "availableQuantity",
)

_EXPORT_SCHEMA = TABLE_SCHEMAS["stored_catalog"]


class CatalogStore(Store):
    """A versioned store containing the following tables.

    - ``catalog``: the 32 catalog fields, followed by the ``AUDIT_SCHEMA`` columns, which are null unless a job sets them.
    - ``quarantine``: input rows that could not be loaded, with their ``reasons``.
    - ``keyless``: rows dropped from an imported catalog because their id is not an integer.
    """

    def adopt(self, location: str) -> Version:
        """Register an existing Parquet catalog as the current version. Its files are never copied or modified."""
        table = Table(
            _EXPORT_SCHEMA.jsonValue(), [Folder(self.spark, location).address]
        )
        self.require_present(table)
        return self.commit(
            self.base_for_batch_job().successor({CATALOG_TABLE: table}, job="adopt")
        )

    def adopt_table(self, table_name: str) -> Version:
        """Copy a Spark table or view, such as ``shop.products``, and commit it as the current version."""
        snapshot = self.write(
            CATALOG_TABLE, self.spark.table(table_name).to(_EXPORT_SCHEMA)
        )
        table = Table(_EXPORT_SCHEMA.jsonValue(), snapshot.folders)
        return self.commit(
            self.base_for_batch_job().successor({CATALOG_TABLE: table}, job="adopt")
        )

    def base_for_batch_job(self) -> Version:
        """Return the latest version as the base for a batch job.

        Raises CatalogError if a stream maintains this catalog, because another job's commit would stop the stream.
        """
        base_version = self.latest()
        if "batch_id" in base_version.notes:
            raise CatalogError(
                f"a stream keeps {self.location} current; send changes through its feed"
            )
        return base_version

    def commit(self, version: Version) -> Version:
        """Commit a version and update the store's views to reference it."""
        super().commit(version)
        for marker_file in self._views().names("*.view"):
            self._point(marker_file.removesuffix(".view"), version)
        return version

    def catalog(self, version: Version | None = None) -> DataFrame:
        """Read the 32 catalog fields as of ``version``, which defaults to the current version."""
        return self.read(CATALOG_TABLE, version).selectExpr(*CATALOG_FIELDS)

    def overview(self, *audit_columns: str) -> DataFrame:
        """Return each current product's id, title, breadcrumbs, price and stock, followed by ``audit_columns``."""
        return self.read(CATALOG_TABLE).selectExpr(*OVERVIEW_COLUMNS, *audit_columns)

    def expose_as(self, view_name: str) -> None:
        """Publish the 32 catalog fields as a permanent SQL view, such as ``shop.catalog``, updated on every commit.

        The view name is persisted in the store, so jobs in later sessions also update the view.
        """
        self._point(view_name, self.current())
        if not self._views().has(f"{view_name}.view"):
            self._views().create_text(f"{view_name}.view", "")

    def _views(self) -> Folder:
        return Folder(self.spark, f"{self.location}/views")

    def _point(self, view_name: str, version: Version) -> None:
        paths = (
            self.addresses(version.tables[CATALOG_TABLE])
            if CATALOG_TABLE in version.tables
            else []
        )
        uris = [Folder(self.spark, path).address for path in paths]
        selects = [
            f"select {quote_all(CATALOG_FIELDS)} from parquet.{quote(uri)}"
            for uri in uris
        ]
        query = (
            " union all ".join(selects)
            or f"select inline(cast(array() as array<{CATALOG_SCHEMA.simpleString()}>))"
        )
        self.spark.sql(
            f"create or replace view {'.'.join(map(quote, view_name.split('.')))} as {query}"
        )

    def stored_rows(self, version: Version) -> DataFrame:
        """Return the catalog with a ``row_no`` column for merging, or an empty DataFrame if no catalog exists yet.

        Only an imported catalog can contain duplicate keys. If it has no ``row_no``, a row hash is used as the
        tiebreaker so that deduplication is deterministic.
        """
        if CATALOG_TABLE not in version.tables:
            return create_empty_df(self.spark, _EXPORT_SCHEMA)
        row_no_sql = (
            "coalesce(row_no, xxhash64(*))" if is_externally_written(version) else "0L"
        )
        return self.read(CATALOG_TABLE, version).withColumn(
            "row_no", F.expr(row_no_sql)
        )

    def write_catalog(self, products: DataFrame, by: str | None = None) -> Table:
        """Write the ``product`` struct and audit columns, optionally partitioned into one catalog per ``by`` value.

        Missing required fields are counted during the write. If any are found, IncompleteProductsError is raised
        so that the rows cannot be committed.
        """
        observation = Observation()
        observed = products.observe(
            observation, *count_rule_matches(required_field_rules("product"))
        )
        null_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in AUDIT_SCHEMA
            if field.name not in products.columns
        }
        rows = observed.withColumns(null_columns).select(
            "product.*", *AUDIT_SCHEMA.names, *([by] if by else [])
        )
        table = (
            self.write_by(CATALOG_TABLE, rows, by)
            if by
            else self.write(CATALOG_TABLE, rows)
        )
        if violations := {
            rule: count for rule, count in observation.get.items() if count
        }:
            raise IncompleteProductsError(violations)
        return table


def is_externally_written(version: Version) -> bool:
    """Return whether the version's catalog was produced outside this library."""
    return (
        CATALOG_TABLE in version.tables
        and version.tables[CATALOG_TABLE].schema == _EXPORT_SCHEMA.jsonValue()
    )


def get_feed_metadata(version: Version) -> dict[str, Any]:
    """Return the metadata identifying the catalog's source feed. Jobs that load no feed carry it forward."""
    return {key: version.notes.get(key) for key in ("feed_date", "undated_feed")}
