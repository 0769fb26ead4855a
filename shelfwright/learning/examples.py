"""Build training examples from products and report holdout metrics."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import cells
from shelfwright.functions.quoting import literal, quote
from shelfwright.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Tokens are hashed to this many features, so a model's size does not grow with the vocabulary.
DIMENSIONS = 1 << 15
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class PredictionResult:
    """A model's predictions and holdout metrics. A metric is None if there are no holdout rows to evaluate."""

    predictions: DataFrame
    metrics: Mapping[str, float | None]


def report(
    model_name: str, predictions: DataFrame, **metrics: float | None
) -> PredictionResult:
    """Log a model's metrics and return them with its predictions."""
    log.info("%s: %s", model_name, metrics)
    return PredictionResult(predictions, metrics)


def attribute_tokens(columns: Sequence[str]) -> Column:
    """Build a 'column=value' token for each non-blank column, with the value trimmed and lowercased."""
    tokens = [
        f"concat({literal(column + '=')}, nullif(lower(trim({quote(column)})), ''))"
        for column in columns
    ]
    return F.expr(f"array_compact(array({', '.join(tokens)}))")


def word_tokens(column: str) -> Column:
    """Build a 'column:word' token for each distinct word in a text column."""
    return F.transform(
        F.array_distinct(cells.words(column)),
        lambda word: F.concat(F.lit(f"{column}:"), word),
    )


def product_tokens(attribute_columns: Sequence[str]) -> Column:
    """Build tokens from a product's title, description and the given attribute columns."""
    return F.concat(
        word_tokens("summary"),
        word_tokens("description"),
        attribute_tokens(attribute_columns),
    )


def vectorize(df: DataFrame, num_features: int = DIMENSIONS) -> DataFrame:
    """Hash ``tokens`` into a binary feature column named ``vector``."""
    return HashingTF(
        inputCol="tokens", outputCol="vector", numFeatures=num_features, binary=True
    ).transform(df)


def build_examples(products: DataFrame, label_col: str, tokens: Column) -> DataFrame:
    """Materialize each product's ``id``, label, hashed ``tokens`` and ``held_out`` flag.

    About 20% of the labelled products are held out. The split uses a hash of the id, so it is deterministic
    across runs and partitionings. If the training set would be empty, no rows are held out.
    """
    holdout_sql = f"{label_col} is not null and pmod(xxhash64(id), {_HOLDOUT_MODULUS}) = 0 as held_out"
    hashed_tokens = F.transform(tokens, lambda token: F.xxhash64(token)).alias("tokens")
    examples = products.select("id", label_col, F.expr(holdout_sql), hashed_tokens)
    materialized, counts = materialize_with_metrics(
        examples, training=f"count_if({label_col} is not null and not held_out)"
    )
    return (
        materialized
        if counts["training"]
        else materialized.withColumn("held_out", F.lit(False))
    )
