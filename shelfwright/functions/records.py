"""Expressions over a catalog product stored in a single struct column."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from shelfwright.functions.quoting import literal, quote
from shelfwright.functions.rules import Rules
from shelfwright.schema import CATALOG_SCHEMA, OUT_OF_STOCK


def build_product_struct(fields: Mapping[str, Column]) -> Column:
    """Build a product struct with all 32 fields. Missing fields default to null, or to empty for arrays."""

    def field_or_default(name: str, data_type: DataType) -> Column:
        if name in fields:
            return fields[name].alias(name)
        default = "array()" if isinstance(data_type, ArrayType) else "null"
        return F.expr(f"cast({default} as {data_type.simpleString()}) as {quote(name)}")

    return F.struct(
        *[field_or_default(field.name, field.dataType) for field in CATALOG_SCHEMA]
    )


def normalize_product(
    product_col: str, finite_only: bool = False, field: str | None = None
) -> Column:
    """Recursively replace null arrays with empty ones in the product or one ``field``. Null structs stay null.

    With ``finite_only``, NaN and infinite values are also replaced with null, because JSON cannot represent them.
    """

    def normalize(expr: str, data_type: DataType, depth: int) -> str:
        if isinstance(data_type, ArrayType):
            item = f"item{depth}"
            normalized_item = normalize(item, data_type.elementType, depth + 1)
            items = (
                expr
                if normalized_item == item
                else f"transform({expr}, {item} -> {normalized_item})"
            )
            return f"coalesce({items}, array())"
        if isinstance(data_type, StructType):
            original = {
                field.name: f"{expr}.{quote(field.name)}" for field in data_type
            }
            normalized = {
                field.name: normalize(original[field.name], field.dataType, depth)
                for field in data_type
            }
            pairs = ", ".join(
                f"{literal(name)}, {sql}" for name, sql in normalized.items()
            )
            return (
                expr
                if normalized == original
                else f"if({expr} is null, null, named_struct({pairs}))"
            )
        if finite_only and isinstance(data_type, DoubleType):
            return f"if(abs({expr}) < double('inf'), {expr}, null)"
        return expr

    expr, data_type = quote(product_col), CATALOG_SCHEMA
    if field:
        expr, data_type = f"{expr}.{quote(field)}", data_type[field].dataType
    # The cast makes every field nullable again; Arrow rejects a non-nullable list inside a null struct.
    return F.expr(
        f"cast({normalize(expr, data_type, 0)} as {data_type.simpleString()})"
    )


def delisted(product_col: str, when: str = "true") -> Column:
    """Mark the product out of stock with quantity 0 where the SQL condition ``when`` is true."""
    overrides = {"availability": literal(OUT_OF_STOCK), "availableQuantity": "0"}

    def field_sql(name: str) -> str:
        value = f"{quote(product_col)}.{quote(name)}"
        return f"if({when}, {overrides[name]}, {value})" if name in overrides else value

    return F.expr(
        f"struct({', '.join(f'{field_sql(name)} as {quote(name)}' for name in CATALOG_SCHEMA.names)})"
    )


def required_field_rules(product_col: str) -> Rules:
    """Return the not-null checks that a product must pass to enter the catalog. Empty strings pass."""
    return {
        "missing_id": f"{quote(product_col)}.id is null",
        "missing_title": f"{quote(product_col)}.title is null",
        "missing_image_uri": f"exists({quote(product_col)}.images, image -> image.uri is null)",
    }


def department_name(breadcrumbs_col: str, separator: str) -> Column:
    """Return the top-level category of the first breadcrumb in the array, or '' if there is none."""
    return F.expr(
        f"coalesce(substring_index(get({quote(breadcrumbs_col)}, 0), {literal(separator)}, 1), '')"
    )
