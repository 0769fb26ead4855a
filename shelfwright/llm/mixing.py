"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents in shuffled order, repeated for a number of epochs. A copy's virtual finish
time is the source's cumulative word count, including that copy, divided by the source's weight. Sorting all copies
by that time interleaves the sources so that every prefix has the target proportions. The mix is the prefix that fits
the budget. When a source is exhausted, its share is redistributed to the others in proportion to their weights.

No source is ever collected into a single task: all running totals are computed over range partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.documents import row_key, unused_column_name, word_count
from shelfwright.llm.running_totals import with_running_totals
from shelfwright.llm.workspace import Stored
from shelfwright.operators.lookup import lookup, materialize_with_stats

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get the default."""
    weight_map = F.create_map(
        *[
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    weight = F.try_element_at(weight_map.cast("map<string, double>"), F.col("source"))
    return lambda sources_df: sources_df.withColumn(
        "weight", F.coalesce(weight, F.lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_running_totals(
            sources_df, [F.col("source").asc_nulls_last()], place=F.lit(1)
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """A planned mix of ``docs``.

    Attributes:
        queue: One row per document: its ``size``, its source's ``source_size`` and ``target``, and a row id, ``ticket``.
        schedule: One row per selected copy: its ``ticket``, 0-based ``epoch`` and 1-based ``position``.
    """

    docs: DataFrame
    queue: DataFrame
    schedule: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weighting: Weighting,
        share: float = 1.0,
        epochs: int = 3,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix of at most ``share`` times the corpus word count, using each document at most ``epochs`` times.

        Documents are never split. Null is treated as a separate source. Documents without words, including null
        texts, and sources with a non-positive weight are never selected. Duplicate rows are queued separately. Ties in
        finish time are broken by the shuffled order, which depends only on ids, texts and the seed, so the result
        is deterministic.
        """
        if share < 0 or epochs < 1:
            raise ValueError(
                "share must not be negative, and epochs must be at least 1"
            )
        columns = [
            "doc_id",
            F.col("source").cast("string"),
            _source_row_key().alias("identity"),
            word_count().alias("size"),
        ]
        doc_sizes_df = Stored(docs.select(*columns)).rows
        sources_df = Stored(
            doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        ).rows
        budget = share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
        sources_df = _with_targets(weighting(sources_df), budget, epochs)

        # The per-source running total is the global running total minus the word count of all preceding sources.
        sources_df = with_running_totals(
            sources_df, [F.col("source")], source_end=F.col("source_size")
        )
        shuffled_order = [
            F.col("source"),
            F.xxhash64("identity", F.lit(seed)),
            F.col("identity"),
        ]
        ordered_df = with_running_totals(
            doc_sizes_df, shuffled_order, end=F.col("size"), ticket=F.lit(1)
        )
        # Wrap the join key in a struct to make the join null-safe.
        source_lookup = materialize_with_stats(
            sources_df.withColumn("origin", F.struct("source")).drop("source")
        )
        queue_df = lookup(
            ordered_df.withColumn("origin", F.struct("source")), source_lookup, "origin"
        )

        copies_df = (
            queue_df.where("size > 0 and weight > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
            .withColumn(
                "finish",
                F.expr("(end - source_end + (epoch + 1) * source_size) / weight"),
            )
            .select("ticket", "identity", "epoch", "size", "finish")
        )
        interleaved_df = with_running_totals(
            copies_df,
            [F.col("finish"), F.col("ticket")],
            words=F.col("size"),
            position=F.lit(1),
        )
        schedule_df = interleaved_df.where(F.col("words") <= budget).select(
            "ticket", "identity", "epoch", "position"
        )
        return cls(
            docs,
            queue_df.select(
                "ticket", "doc_id", "source", "size", "source_size", "target"
            ),
            schedule_df,
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: all columns of each selected copy, its ``epoch`` and its training ``position``."""
        join_key = unused_column_name(self.docs)
        # Deduplicate on the join key so that duplicate rows do not fan out in the join.
        distinct_df = (
            self.docs.drop("epoch", "position")
            .withColumn(join_key, _source_row_key())
            .dropDuplicates([join_key])
        )
        return distinct_df.join(
            self.schedule.select(
                F.col("identity").alias(join_key), "epoch", "position"
            ),
            join_key,
        ).drop(join_key)

    def report(self) -> DataFrame:
        """Return each document's ``size``, its source's ``source_size`` and ``target``, and the words ``taken`` from it."""
        copy_counts_df = self.schedule.groupBy("ticket").count()
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(count, 0) as taken",
            "source",
        ]
        return self.queue.join(copy_counts_df, "ticket", "left").selectExpr(*columns)


def _source_row_key() -> Column:
    return F.concat_ws("/", row_key(), F.col("source").cast("string"))


def _with_targets(sources_df: DataFrame, budget: float, epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common level, capped at its capacity.

    Sources are exhausted in order of capacity / weight. Assuming that exactly the preceding sources are exhausted
    gives each source a lower bound on the level. It is exact for the first unexhausted source, so the maximum is used.
    """
    capacity = F.col("source_size") * epochs
    weight = F.col("weight")
    active_df = sources_df.where(weight > 0)
    reverse_exhaustion_order = [(capacity / weight).desc(), F.col("source")]
    suffix_sums_df = with_running_totals(
        active_df, reverse_exhaustion_order, open_supply=capacity, open_weight=weight
    )
    total_capacity = active_df.agg(F.sum(capacity)).first()[0] or 0
    level = (
        suffix_sums_df.agg(
            F.max(
                (F.col("open_supply") - total_capacity + budget) / F.col("open_weight")
            )
        ).first()[0]
        or 0.0
    )
    return sources_df.withColumn(
        "target",
        F.least(capacity.cast("double"), F.greatest(weight, F.lit(0.0)) * level),
    )
