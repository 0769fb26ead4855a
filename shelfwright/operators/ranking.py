"""Per-group deduplication, top-N and medians that avoid shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.quoting import quote, quote_all
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.schema import has_fixed_width

_SKETCH_ACCURACY = 10_000
_MEDIAN_MARGIN = 3 / _SKETCH_ACCURACY


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value per key, plus any ``aggregates`` over all the key's rows.

    Rows that tie on ``order_by`` must be exact duplicates. Partial aggregation runs before the shuffle, so each
    task shuffles one row per key regardless of the number of duplicates.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    value_columns = [field.name for field in value_fields]
    grouped = df.groupBy(*keys)
    if all(has_fixed_width(field.dataType) for field in value_fields):
        # Fixed-width values allow hash aggregation, which avoids two sorts.
        first_values = [
            F.expr(f"min_by({quote(name)}, {quote(order_by)}) as {quote(name)}")
            for name in value_columns
        ]
        return grouped.agg(*first_values, *aggregates)
    first_row = F.expr(
        f"min_by(struct({quote_all(value_columns)}), {quote(order_by)}) as _first"
    )
    aggregated = grouped.agg(first_row, *aggregates)
    return aggregated.selectExpr(
        *[
            "_first.*" if name == "_first" else quote(name)
            for name in aggregated.columns
        ]
    )


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key under the SQL ordering ``order_by``, with a 1-based ``rank``.

    Spark applies a rank limit of this form in each task before the shuffle, so the task that ranks a key
    receives at most ``limit`` rows from each upstream task.
    """
    rank_sql = f"row_number() over (partition by {quote_all(keys)} order by {order_by}) as rank"
    return df.selectExpr("*", rank_sql).where(f"rank <= {limit:d}")


def compute_lower_medians(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return the exact lower ``median`` of the non-null values per key, and their count as ``size``.

    A quantile sketch first bounds each median to within a few ten-thousandths of the group's ranks. Values outside
    the bounds only need counting, so only the distinct values within them are sorted. The input is read twice.
    """
    values = df.selectExpr(quote(key), f"{quote(value_column)} as value").where(
        "value is not null"
    )
    quantiles_sql = f"array({0.5 - _MEDIAN_MARGIN}, {0.5 + _MEDIAN_MARGIN})"
    bounds = values.groupBy(key).agg(
        F.expr(
            f"percentile_approx(value, {quantiles_sql}, {_SKETCH_ACCURACY}) as bracket"
        ),
        F.expr("count(*) as size"),
    )
    return (
        lookup(values, materialize_with_stats(bounds), key, "inner")
        .groupBy(
            key,
            "size",
            F.expr("least(greatest(value, bracket[0]), bracket[1]) as value"),
        )
        .count()
        .selectExpr(
            "*",
            f"sum(count) over (partition by {quote(key)} order by value) as at_or_below",
        )
        .where("2 * at_or_below >= size and 2 * (at_or_below - count) < size")
        .selectExpr(quote(key), "value as median", "size")
    )
