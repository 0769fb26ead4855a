"""Cluster products by their attributes, independently of the category tree."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from shelfwright.learning.examples import attribute_tokens, vectorize
from shelfwright.operators.feed import deduplicate_feed
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.schema import ATTRIBUTE_COLUMNS
from shelfwright.sources.scratch import materialize_with_metrics

_DIMENSIONS = 1 << 13
_PRODUCTS_PER_TASK = 100_000
_MAX_TASKS = 10_000


def cluster_products(
    feed: DataFrame, num_clusters: int = 20, seed: int = 1
) -> DataFrame:
    """Return the attribute count (``features``) and k-means ``cluster`` of each product that has attributes.

    Products with identical attributes become one weighted point. k-means samples its initial centroids per partition,
    so the points are partitioned and sorted by their tokens to make the clustering deterministic.
    """
    deduplicated = deduplicate_feed(feed, tokens=attribute_tokens(ATTRIBUTE_COLUMNS))
    products, counts = materialize_with_metrics(
        deduplicated.where("size(tokens) > 0").select("id", "tokens"),
        products="count(*)",
    )
    num_partitions = min(1 + counts["products"] // _PRODUCTS_PER_TASK, _MAX_TASKS)
    points = materialize_with_stats(
        products.groupBy("tokens")
        .count()
        .repartition(num_partitions, "tokens")
        .sortWithinPartitions("tokens")
    )
    if points.metrics["rows"] > num_clusters:
        k_means = KMeans(
            featuresCol="vector",
            weightCol="count",
            k=num_clusters,
            maxIter=10,
            seed=seed,
        )
        clustered = k_means.fit(vectorize(points.frame, _DIMENSIONS)).transform(
            vectorize(products, _DIMENSIONS)
        )
    else:
        # k-means cannot always handle k or fewer points, so assign each point its own cluster.
        assignments = points.select(
            "tokens", "row_number() over (order by tokens) - 1 as prediction"
        )
        clustered = lookup(products, assignments, "tokens")
    return clustered.selectExpr(
        "id", "size(tokens) as features", "prediction as cluster"
    )
