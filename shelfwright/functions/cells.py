"""Parse a feed's string columns into keys, numbers, category codes and words. These expressions never raise."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.quoting import literal, quote
from shelfwright.schema import IN_STOCK, OUT_OF_STOCK

# Stricter than Spark's casts, which also accept tabs, 'NaN', 'Infinity', hexadecimal and suffixes such as '1d'.
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_WORD_PATTERN = r"[\p{L}\p{Nd}]+"

_CATEGORY_CODES_SQL = "if(category != '', category, coalesce(categoryGallery, ''))"


def parse_integer(column: str) -> Column:
    """Parse the column as a 64-bit integer ('007' and ' +7' give 7), returning null for invalid values."""
    raw = quote(column)
    parsed = f"try_cast({raw} as bigint)"
    # Fast path: nearly all values are in canonical form, and a round-trip cast is much cheaper than the regex.
    return F.expr(
        f"if(string({parsed}) = {raw} or {raw} rlike r'{_INTEGER_PATTERN}', {parsed}, null)"
    )


def parse_number(column: str) -> Column:
    """Parse the column as a finite double, returning null for invalid values ('49,90', '$40', 'NaN', '1e999')."""
    raw = quote(column)
    parsed = f"try_cast({raw} as double)"
    return F.expr(
        f"if({raw} rlike r'{_NUMBER_PATTERN}' and abs({parsed}) < double('inf'), {parsed}, null)"
    )


def has_stock(column: str = "inventory") -> Column:
    """Return whether the value is a positive integer. Unparseable values count as out of stock."""
    return F.coalesce(parse_integer(column) > 0, F.lit(False))


def availability(quantity_col: str) -> Column:
    """Map a numeric quantity to a stock status: in stock if positive, out of stock otherwise. Nulls propagate."""
    quantity = quote(quantity_col)
    return F.expr(
        f"case when {quantity} > 0 then '{IN_STOCK}' when {quantity} <= 0 then '{OUT_OF_STOCK}' end"
    )


def code_list() -> Column:
    """Return the comma-separated category codes from ``category``, falling back to ``categoryGallery`` if blank."""
    return F.expr(_CATEGORY_CODES_SQL)


def category_codes() -> Column:
    """Split the category codes, preserving whitespace, order and duplicates. Returns [''] if both columns are blank."""
    return F.expr(f"split({_CATEGORY_CODES_SQL}, ',')")


def first_code() -> Column:
    """Return the first category code, which is the product's primary category."""
    return F.expr(f"substring_index({_CATEGORY_CODES_SQL}, ',', 1)")


def words(column: str) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving order and duplicates."""
    return F.expr(
        f"transform(regexp_extract_all({quote(column)}, r'{_WORD_PATTERN}', 0), word -> lower(word))"
    )


def unpivot_columns(columns: Iterable[str], value_col: str) -> Column:
    """Return a generator that unpivots the columns into ``column_name`` and a value column named by ``value_col``."""
    pairs = [f"{literal(column)}, coalesce({quote(column)}, '')" for column in columns]
    return F.expr(
        f"stack({len(pairs)}, {', '.join(pairs)}) as (column_name, {quote(value_col)})"
    )
