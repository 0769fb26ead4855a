"""Complement naive Bayes (Rennie et al., 2003), built on aggregations and joins to support any number of labels.

A label scores highly if a product's tokens are rare among the products of all other labels. Unlike standard naive
Bayes, this is not biased toward large classes. The model is a table with one row per observed (token, label) pair.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.learning.examples import DIMENSIONS
from shelfwright.operators.lookup import MeasuredFrame, lookup, materialize_with_stats
from shelfwright.session import ROWS_PER_TASK, get_setting
from shelfwright.sources.scratch import materialize_with_metrics


def predict_labels(training: DataFrame, products: DataFrame) -> DataFrame:
    """Train on ``tokens`` and ``label``, and return each product's ``id``, ``predicted`` and ``confidence``.

    A product is scored against every label it shares a token with, and is omitted if there is none.
    Ties go to the last label in sort order.
    """
    cooccurrences = (
        training.selectExpr("explode(tokens) as token", "label")
        .groupBy("token", "label")
        .count()
    )
    counts, totals = materialize_with_metrics(
        cooccurrences, tokens="coalesce(sum(count), 0)"
    )
    token_totals = materialize_with_stats(
        counts.groupBy("token").agg(
            F.sum("count").alias("of_token"), F.count("*").alias("labels")
        ),
        labels_per_token="coalesce(sum(double(of_token) * labels) / sum(of_token), 0)",
    )
    label_totals = materialize_with_stats(
        counts.groupBy("label").agg(F.sum("count").alias("of_label"))
    )
    weights = lookup(
        lookup(counts, token_totals, "token"), label_totals, "label"
    ).selectExpr(
        "token",
        "label",
        "ln((of_token + 1) / (of_token - count + 1)) as weight",
        f"ln({totals['tokens']} - of_label + {DIMENSIONS}) as per_token",
    )

    return (
        _join_token_weights(
            products,
            materialize_with_stats(weights),
            label_totals.metrics["rows"],
            token_totals.metrics["labels_per_token"],
        )
        .groupBy("id", "label")
        .agg(F.expr("round(sum(weight) + max(size * per_token), 9) as score"))
        .selectExpr("*", "exp(score - max(score) over (partition by id)) as odds")
        .groupBy("id")
        .agg(
            F.expr("max(struct(score, label)).label as predicted"),
            F.expr("1 / sum(odds) as confidence"),
        )
    )


def _join_token_weights(
    products: DataFrame,
    weights: MeasuredFrame,
    num_labels: int,
    labels_per_token: float,
) -> DataFrame:
    """Join each product's tokens to the model weights, partitioned by ``id`` for all downstream steps.

    A task holds one score per product and label, a fan-out that Spark cannot infer from the input size. The partition
    count is therefore derived from the estimated number of scores.
    """
    num_products, num_tokens = products.selectExpr(
        "count(*)", "coalesce(sum(size(tokens)), 0)"
    ).first()
    spark = products.sparkSession
    estimated_scores = min(num_products * num_labels, num_tokens * labels_per_token)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimated_scores / get_setting(spark, ROWS_PER_TASK)),
    )
    tokens_df = products.select("id", "tokens")
    explode_exprs = ("id", "size(tokens) as size", "explode(tokens) as token")
    if weights.fits_broadcast:
        return lookup(
            tokens_df.repartition(num_partitions, "id").selectExpr(*explode_exprs),
            weights,
            "token",
            "inner",
        )
    return lookup(
        tokens_df.selectExpr(*explode_exprs), weights, "token", "inner"
    ).repartition(num_partitions, "id")
