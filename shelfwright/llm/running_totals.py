"""Running totals and row numbers in a global order, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.llm.workspace import Stored


def with_running_totals(
    frame: DataFrame, order_by: Sequence[Column], **values: Column
) -> DataFrame:
    """Add a column for each entry in ``values`` with its running total in global order, including the current row.

    Rows are range-partitioned and summed within each partition. The partitioned rows are materialized, because
    range bounds are sampled and could change on recomputation. Each partition's sums are then offset by the totals
    of the preceding partitions, using a broadcast table with one row per shuffle partition.
    """
    partitioned = (
        frame.withColumns(values)
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    materialized = Stored(partitioned).rows
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = materialized.groupBy("_range").agg(
        *[F.sum(name).alias(name) for name in values]
    )
    offsets = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in values
    ]
    with_offsets = materialized.join(
        F.broadcast(
            partition_totals.select("_range", F.struct(*offsets).alias("_lift"))
        ),
        "_range",
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(name).over(running_window) + F.col("_lift")[name] for name in values
    }
    return Stored(with_offsets.withColumns(running_totals).drop("_range", "_lift")).rows
