"""Impute missing departments, materials and list prices in the product feed."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import cells
from shelfwright.functions.quoting import literal
from shelfwright.learning.examples import (
    PredictionResult,
    build_examples,
    product_tokens,
    report,
    vectorize,
)
from shelfwright.learning.naive_bayes import predict_labels
from shelfwright.operators.feed import deduplicate_feed
from shelfwright.operators.lookup import MeasuredFrame, lookup
from shelfwright.schema import ATTRIBUTE_COLUMNS
from shelfwright.sources.scratch import materialize_with_metrics

_TEXT_COLUMNS = ("summary", "description")
_DESCRIPTIVE_COLUMNS = ("prod_categ", *ATTRIBUTE_COLUMNS)

# Ridge penalty, expressed as the number of pseudo-observations with no price effect per token.
_PRIOR_PRODUCTS = 5


def suggest_department(feed: DataFrame, departments: MeasuredFrame) -> PredictionResult:
    """Predict every product's department from text and attributes, using labels from the primary category code."""
    products = deduplicate_feed(
        feed, *_TEXT_COLUMNS, *_DESCRIPTIVE_COLUMNS, code=cells.first_code()
    )
    examples = build_examples(
        lookup(products, departments, "code"),
        "department",
        product_tokens(_DESCRIPTIVE_COLUMNS),
    )
    return classify(examples, "department")


def impute_material(feed: DataFrame) -> PredictionResult:
    """Predict every product's ``materialMain``, trimmed and lowercased, from its text and other attributes."""
    feature_columns = [
        column for column in _DESCRIPTIVE_COLUMNS if column != "materialMain"
    ]
    products = deduplicate_feed(
        feed,
        *_TEXT_COLUMNS,
        *feature_columns,
        material=F.expr("nullif(lower(trim(materialMain)), '')"),
    )
    return classify(
        build_examples(products, "material", product_tokens(feature_columns)),
        "material",
    )


def classify(examples: DataFrame, label_col: str) -> PredictionResult:
    """Add a ``predicted`` label and a ``confidence`` (a ranking score, not a probability) to every example.

    The baseline always predicts the training set's majority class, which is also the fallback if no token is known.
    """
    training = examples.where(f"{label_col} is not null and not held_out").selectExpr(
        "tokens", f"{label_col} as label"
    )
    majority_row = (
        training.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    )
    majority_label = literal(majority_row["label"]) if majority_row else "string(null)"
    scored = examples.drop("tokens").join(
        predict_labels(training, examples), "id", "left"
    )
    fallback_columns = {
        "predicted": F.expr(f"coalesce(predicted, {majority_label})"),
        "confidence": F.expr(f"coalesce(confidence, nvl2({majority_label}, 0d, null))"),
    }
    predictions, metrics = materialize_with_metrics(
        scored.withColumns(fallback_columns),
        accuracy=f"avg(if(held_out, int({label_col} = predicted), null))",
        baseline=f"avg(if(held_out, int({label_col} = {majority_label}), null))",
    )
    return report(label_col, predictions, **metrics)


def estimate_list_price(feed: DataFrame) -> PredictionResult:
    """Predict every product's list price from text and attributes, using ridge regression on log prices.

    Predictions are clipped to the range of the training prices. The metric is the mean absolute error of log
    prices, and the baseline always predicts the median training price.
    """
    products = deduplicate_feed(
        feed,
        *_TEXT_COLUMNS,
        *_DESCRIPTIVE_COLUMNS,
        list_price=cells.parse_number("listPrice"),
    )
    products = products.withColumn(
        "list_price", F.expr("if(list_price > 0, list_price, null)")
    )
    products = vectorize(
        build_examples(products, "list_price", product_tokens(_DESCRIPTIVE_COLUMNS))
    )
    training = products.where("list_price is not null and not held_out").withColumn(
        "label", F.ln("list_price")
    )
    num_examples, min_price, median_price, max_price = training.selectExpr(
        "count(*)",
        "min(list_price)",
        "percentile_approx(list_price, 0.5)",
        "max(list_price)",
    ).first()
    if not num_examples:
        null_predictions = products.selectExpr(
            "id", "list_price", "held_out", "double(null) as predicted"
        )
        return report("list_price", null_predictions, error=None, baseline=None)

    regression = LinearRegression(
        featuresCol="vector",
        solver="l-bfgs",
        maxIter=15,
        regParam=_PRIOR_PRODUCTS / num_examples,
        standardization=False,
    )
    predicted_sql = (
        f"least(greatest(exp(prediction), {min_price!r}d), {max_price!r}d) as predicted"
    )
    predictions, metrics = materialize_with_metrics(
        regression.fit(training)
        .transform(products)
        .selectExpr("id", "list_price", "held_out", predicted_sql),
        error="avg(if(held_out, abs(ln(list_price) - ln(predicted)), null))",
        baseline=f"avg(if(held_out, abs(ln(list_price) - ({math.log(median_price)!r}d)), null))",
    )
    return report("list_price", predictions, **metrics)
