"""Build nested product fields from flat feed columns. Assumes nulls have been replaced with empty strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.quoting import literal, quote, quote_all
from shelfwright.options import MappingOptions

# A size list containing this substring marks the product as unsized.
_ONE_SIZE = "One Size"

_SIZES_STATUS = rf"""
    case when coalesce(sizes, '') = '' then 'blank'
         when contains(sizes, '{_ONE_SIZE}') then 'one_size'
         when sizes rlike r'\A[^,:]*+:[^,]*+(?:,[^,:]*+:[^,]*+)*+\z' then 'sized'
         else 'malformed' end"""

MALFORMED_SIZES = f"{_SIZES_STATUS} = 'malformed'"


def _non_blank_values(columns: Sequence[str]) -> Column:
    return F.expr(
        f"array_remove(cast(array({quote_all(columns)}) as array<string>), '')"
    )


def tags(options: MappingOptions) -> Column:
    """Return the non-empty values of the tag columns. Values are never split or trimmed, so ' ' is a tag."""
    return _non_blank_values(options.tags)


def materials(options: MappingOptions) -> Column:
    """Return the non-empty values of the material columns."""
    return _non_blank_values(options.materials)


def attributes(options: MappingOptions) -> Column:
    """Build one key/value entry per non-empty attribute, in configured order, with searchable and indexable flags.

    The nested structs are built in a lambda. Inlining them per column would make Spark generate a method too
    large for the JVM to compile, which triples the cost of the whole mapping.
    """
    flat_structs = ", ".join(
        f"struct({literal(column)} as key, {quote(column)} as text,"
        f" {column in options.searchable} as searchable, {column in options.indexable} as indexable)"
        for column in options.attributes
    )
    entries_sql = f"cast(array({flat_structs}) as array<struct<key:string, text:string, searchable:boolean, indexable:boolean>>)"
    return build_attributes(entries_sql)


def build_attributes(entries_sql: str) -> Column:
    """Convert an SQL array of ``(key, text, searchable, indexable)`` to catalog attributes, skipping empty texts."""
    return F.expr(
        f"""transform(filter({entries_sql}, a -> a.text != ''), a -> named_struct(
        'key', a.key,
        'value', named_struct('text', array(a.text), 'numbers', cast(array() as array<double>),
                              'searchable', a.searchable, 'indexable', a.indexable)))"""
    )


def sizes_status() -> Column:
    """Classify ``sizes`` as 'blank', 'one_size', 'sized', or 'malformed' if an entry has no colon."""
    return F.expr(_SIZES_STATUS)


def size_labels() -> Column:
    """Extract the labels from ``sizes``: '1:S,2:M' gives S and M. Empty if unsized, null if malformed."""
    return F.expr(f"""
        case {_SIZES_STATUS}
            when 'sized' then regexp_extract_all(sizes, ':([^,:]*+)[^,]*+', 1)
            when 'malformed' then null
            else array() end""")


def price_info(options: MappingOptions) -> Column:
    """Build the price struct from a typed feed row. Prices are copied without rounding or validation."""
    return F.expr(
        f"""named_struct(
        'currencyCode', {literal(options.currency)}, 'price', sale_price, 'originalPrice', list_price,
        'cost', double(null), 'priceEffectiveTime', string(null), 'priceExpireTime', string(null))"""
    )


def images(options: MappingOptions) -> Column:
    """Build a single-element array with the row's square image, even if its URI is blank."""
    image_size = f"{options.image_size:d}L"
    return F.expr(
        f"array(named_struct('uri', main_sq_gy_800X800, 'height', {image_size}, 'width', {image_size}))"
    )
