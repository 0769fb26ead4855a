"""Map flat feed rows to nested products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.errors import MissingColumnsError
from shelfwright.functions import cells, fields, records
from shelfwright.operators.feed import TYPED_COLUMNS
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions
from shelfwright.schema import CATALOG_FIELDS

# Raw columns that the mapping needs only in their typed or resolved form.
_SUPERSEDED_COLUMNS = (
    "productCode",
    "category",
    "categoryGallery",
    "salePrice",
    "listPrice",
    "inventory",
)


def require_mapping_columns(feed: DataFrame, options: MappingOptions) -> None:
    """Fail fast if the feed is missing a column that the mapping reads."""
    missing_columns = options.unknown_cells(feed.columns)
    if missing_columns:
        raise MissingColumnsError(missing_columns)


def mapping_input_columns(options: MappingOptions) -> list[str]:
    """Return the columns of a validated feed that are needed to build a product.

    Jobs shuffle these flat columns and nest them afterwards, because the nested product is several times larger.
    """
    return [
        *TYPED_COLUMNS,
        "breadcrumbs",
        *(column for column in options.cells if _is_copied(column, options)),
    ]


def _is_copied(column: str, options: MappingOptions) -> bool:
    return column not in _SUPERSEDED_COLUMNS or column in (
        *options.tags,
        *options.attributes,
        *options.materials,
    )


def configured_fields(options: MappingOptions) -> dict[str, Column]:
    """Return expressions for the product fields that ``options`` configures."""
    field_exprs = {
        "tags": fields.tags(options),
        "attributes": fields.attributes(options),
        "materials": fields.materials(options),
    }
    if options.available_time:
        field_exprs["availableTime"] = F.col("date_published")
    return field_exprs


def product_fields(options: MappingOptions = DEFAULT_OPTIONS) -> dict[str, Column]:
    """Return every catalog field populated from the feed, as an expression over a valid row of a validated feed."""
    product_id = F.expr("string(product_key)")
    return {
        "id": product_id,
        "type": F.lit("PRIMARY"),
        "primaryProductId": product_id,
        "categories": F.col("breadcrumbs"),
        "title": F.col("summary"),
        "description": F.col("description"),
        "priceInfo": fields.price_info(options),
        "availability": cells.availability("quantity"),
        "availableQuantity": F.col("quantity"),
        "uri": F.col("product_global_url"),
        "images": fields.images(options),
        "sizes": F.coalesce(fields.size_labels(), F.array()),
        **configured_fields(options),
    }


def manual_fields(options: MappingOptions = DEFAULT_OPTIONS) -> list[str]:
    """Return the catalog fields that are not populated from the feed."""
    mapped_fields = product_fields(options)
    return [name for name in CATALOG_FIELDS if name not in mapped_fields]


def product(
    options: MappingOptions = DEFAULT_OPTIONS, replacing: str | None = None
) -> Column:
    """Build the full 32-field product struct for a valid row of a validated feed.

    If the options keep manual fields, they come from the struct column ``replacing``, which is null for a new product.
    """
    preserved_fields = {}
    if replacing and options.keep_manual_fields:
        preserved_fields = {
            name: records.normalize_product(replacing, field=name)
            for name in manual_fields(options)
        }
    return records.build_product_struct(product_fields(options) | preserved_fields)


def map_products(
    validated_feed: DataFrame, options: MappingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return ``line_no`` and the 32 catalog fields for each valid feed row. Duplicate keys are retained."""
    require_mapping_columns(validated_feed, options)
    return (
        validated_feed.where("good")
        .select("line_no", product(options).alias("product"))
        .select("line_no", "product.*")
    )
