"""Apply multiple mapping profiles to a feed at once. Profiles are table rows, so any number is supported."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import fields
from shelfwright.functions.quoting import literal, quote_all
from shelfwright.operators.feed import deduplicate_feed
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.options import LIST_SETTINGS
from shelfwright.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_REFERENCED_COLUMNS_SQL = "concat(tags, attributes, materials)"


@dataclass(frozen=True)
class ProfileValidationResult:
    """The ``accepted`` profiles with their five lists as arrays, and ``refused`` ones with their ``unknown`` columns."""

    accepted: DataFrame
    refused: DataFrame


def validate_profiles(profiles: DataFrame, feed: DataFrame) -> ProfileValidationResult:
    """Validate the comma-separated column lists of each ``profile`` against the feed schema, and log rejections."""
    array_exprs = [
        f"if({name} != '', split({name}, ','), array()) as {option}"
        for name, option in LIST_SETTINGS.items()
    ]
    string_columns_sql = _string_array_sql(
        [name for name, dtype in feed.dtypes if dtype == "string"]
    )
    unknown_columns_sql = (
        f"array_except({_REFERENCED_COLUMNS_SQL}, {string_columns_sql}) as unknown"
    )
    validated = checkpoint(
        profiles.selectExpr("profile", *array_exprs).selectExpr(
            "*", unknown_columns_sql
        )
    )
    rejected = validated.where("size(unknown) > 0").select("profile", "unknown")
    for profile, unknown_columns in rejected.toLocalIterator():
        log.warning(
            "profile %r is refused: the feed has no columns %s",
            profile,
            unknown_columns,
        )
    return ProfileValidationResult(
        validated.where("size(unknown) = 0").drop("unknown"), rejected
    )


def apply_mapping_profiles(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the tags, attributes and materials of every product under each accepted ``profile``.

    Products are hashed into as many buckets as there are shuffle partitions, and profiles are replicated per bucket.
    Only columns referenced by a profile are selected; their number is bounded by the feed's column count.
    """
    used_columns = sorted(
        name
        for (name,) in profiles.selectExpr(f"explode({_REFERENCED_COLUMNS_SQL})")
        .distinct()
        .collect()
    )
    num_buckets = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value_map = F.expr(
        f"map_from_arrays({_string_array_sql(used_columns)}, cast(array({quote_all(used_columns)}) as array<string>))"
    )
    products = deduplicate_feed(feed, cells=value_map).selectExpr(
        "id", "cells", f"pmod(hash(id), {num_buckets}) as lane"
    )
    replicated = materialize_with_stats(
        profiles.selectExpr("*", f"explode(sequence(0, {num_buckets - 1})) as lane")
    )
    entries_sql = """transform(attributes, name -> struct(name as key, cells[name] as text,
        array_contains(searchable, name) as searchable, array_contains(indexable, name) as indexable))"""
    tags, materials = (
        F.expr(f"array_remove(transform({field}, name -> cells[name]), '') as {field}")
        for field in ("tags", "materials")
    )
    attributes = fields.build_attributes(entries_sql).alias("attributes")
    return lookup(products, replicated, "lane", "inner").select(
        "profile", "id", tags, attributes, materials
    )


def _string_array_sql(columns: Sequence[str]) -> str:
    return f"cast(array({', '.join(map(literal, columns))}) as array<string>)"
