"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.quoting import quote, quote_all
from shelfwright.schema import has_fixed_width
from shelfwright.session import BROADCAST_BYTES, ROWS_PER_TASK, get_setting
from shelfwright.sources.scratch import (
    Materializer,
    checkpoint,
    materialize_with_metrics,
)

_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 12

# Keys are counted by hash bucket, so the table of hot buckets has a bounded size regardless of the data.
_BUCKETS = 1 << 16


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame of known size, with any additional ``metrics`` collected in the same pass."""

    frame: DataFrame
    fits_broadcast: bool
    metrics: Mapping[str, Any]

    def select(self, *expressions: str) -> MeasuredFrame:
        """Project columns. ``fits_broadcast`` is not recomputed, so the projection must not make rows larger."""
        return replace(self, frame=self.frame.selectExpr(*expressions))

    def where(self, condition: str) -> MeasuredFrame:
        """Filter rows. ``fits_broadcast`` and ``metrics`` still describe the unfiltered DataFrame."""
        return replace(self, frame=self.frame.where(condition))


def materialize_with_stats(
    frame: DataFrame, materializer: Materializer = checkpoint, **metrics: str
) -> MeasuredFrame:
    """Materialize a DataFrame, observing its ``rows``, uncompressed ``bytes`` and the given SQL aggregates."""
    size_exprs = [str(_BYTES_PER_ROW + _BYTES_PER_VALUE * len(frame.schema))]
    size_exprs += [
        f"coalesce(octet_length(string({quote(field.name)})), 0L)"
        for field in frame.schema
        if not has_fixed_width(field.dataType)
    ]
    total_bytes_sql = f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    materialized, observed = materialize_with_metrics(
        frame, materializer, rows="count(*)", bytes=total_bytes_sql, **metrics
    )
    return MeasuredFrame(
        materialized,
        observed["bytes"] <= get_setting(frame.sparkSession, BROADCAST_BYTES),
        observed,
    )


def lookup(
    df: DataFrame, table: MeasuredFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. ``how`` is left, inner, left_semi or left_anti.

    The table is broadcast if its measured size allows. Otherwise both sides are shuffled, and keys that are
    skewed in ``df`` are salted across several tasks, with the matching lookup rows replicated for each salt.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if table.fits_broadcast:
        return df.join(table.frame.hint("broadcast"), join_keys, how)

    with_split_count = _make_split_count_transform(df, join_keys)
    # Salt by input partition ID: it spreads even identical rows and is stable across task retries.
    salted = with_split_count(df).withColumn(
        "_salt", F.expr("pmod(spark_partition_id(), _splits)")
    )
    replicated = with_split_count(table.frame).withColumn(
        "_salt", F.expr("explode(sequence(0, _splits - 1))")
    )
    return (
        salted.drop("_splits")
        .join(replicated.drop("_splits").hint("merge"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def exclude_matching_keys(
    aggregated: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``aggregated`` with no matching key in ``other``.

    Uses an outer join because Spark may push an anti join below the aggregation, where the keys are still skewed.
    """
    other_keys = other.select(*keys).distinct().withColumn("_present", F.lit(True))
    return (
        aggregated.join(other_keys, list(keys), "left")
        .where("_present is null")
        .drop("_present")
    )


def _make_split_count_transform(
    df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``_splits``, the number of tasks to spread each row's key across."""
    bucket = F.expr(f"pmod(xxhash64({quote_all(keys)}), {_BUCKETS})")
    counts = materialize_with_stats(
        df.groupBy(bucket.alias("_bucket")).count(), total="coalesce(sum(count), 0)"
    )
    rows_per_task = max(
        get_setting(df.sparkSession, ROWS_PER_TASK),
        4 * counts.metrics["total"] // _BUCKETS,
    )
    hot_buckets = counts.frame.where(f"count > {rows_per_task}").selectExpr(
        "_bucket", f"int(ceil(count / {rows_per_task})) as _splits"
    )

    def with_split_count(frame: DataFrame) -> DataFrame:
        joined = frame.withColumn("_bucket", bucket).join(
            hot_buckets.hint("broadcast"), "_bucket", "left"
        )
        return joined.drop("_bucket").withColumn(
            "_splits", F.expr("coalesce(_splits, 1)")
        )

    return with_split_count
