"""Train text classifiers on Spark with distributed gradient descent over a bounded sample of labelled rows."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.documents import text_or_empty
from shelfwright.llm.workspace import Stored

_EXAMPLES_PER_TASK = 2_500
_SLICE_SIZE = 1 << 18

# Maps the current parameters and one task's texts and labels to a fixed-length vector.
LocalStep = Callable[[np.ndarray, pa.Array, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Examples:
    """A materialized training set of ``count`` rows with ``doc_id``, ``text`` and a ``label`` of 0 or 1."""

    rows: DataFrame
    count: int

    @classmethod
    def sample(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int
    ) -> "Examples":
        """Sample at most ``max_examples`` labelled documents by id hash, keeping their full text.

        ``labels`` has ``doc_id`` and ``label``. Rows with a null id or label are ignored. Rows are deduplicated
        by id, keeping the highest label and the last text in sort order.
        """
        sampled_labels_df = (
            labels.where("label is not null")
            .groupBy("doc_id")
            .agg(F.expr("int(max(int(label)) > 0) as label"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
            F.broadcast(sampled_labels_df), "doc_id"
        )
        examples_df = Stored(
            labelled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        ).rows
        return cls(examples_df, examples_df.count())

    def average(self, step: LocalStep, parameters: np.ndarray) -> np.ndarray:
        """Run ``step`` on each shard of the examples and average the resulting vectors, weighted by shard size.

        Executors sum the vectors slice by slice, so the driver collects one vector regardless of task count. Nothing
        stays on disk, so disk usage does not grow with epochs. With no examples, returns the parameters unchanged.
        """
        if not self.count:
            return parameters
        num_examples = self.count
        num_shards = -(-self.count // _EXAMPLES_PER_TASK)
        broadcast_params = self.rows.sparkSession.sparkContext.broadcast(parameters)

        def run_local_step(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("doc_id")
            vector = step(
                broadcast_params.value,
                shard["text"].combine_chunks(),
                shard["label"].to_numpy(),
            )
            weighted = (vector * (len(shard) / num_examples)).astype(np.float32)
            starts = range(0, len(weighted), _SLICE_SIZE)
            slices = [
                weighted[start : start + _SLICE_SIZE].tobytes() for start in starts
            ]
            return pa.table(
                {
                    "start": starts,
                    "share": [shard["share"][0].as_py()] * len(starts),
                    "values": slices,
                }
            )

        def sum_slices(slices: pa.Table) -> pa.Table:
            total = sum(
                np.frombuffer(values, np.float32)
                for values in slices.sort_by("share")["values"].to_pylist()
            )
            return pa.table({"start": slices["start"][:1], "values": [total.tobytes()]})

        sums = Stored(
            self.rows.withColumn(
                "share", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards))
            )
            .groupBy("share")
            .applyInArrow(run_local_step, "start long, share long, values binary")
            .groupBy("start")
            .applyInArrow(sum_slices, "start long, values binary")
        )
        slices = sorted(sums.rows.collect())
        sums.discard()
        broadcast_params.destroy()
        return np.concatenate(
            [np.frombuffer(values, np.float32) for _, values in slices]
        )


def shuffled_example_indexes(
    num_examples: int, min_steps: int, seed: int
) -> np.ndarray:
    """Return indexes for enough full shuffled passes over a task's examples to make at least ``min_steps`` updates."""
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [rng.permutation(num_examples) for _ in range(-(-min_steps // num_examples))]
    )
