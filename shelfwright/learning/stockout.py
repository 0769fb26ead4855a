"""Forecast which in-stock products will be out of stock in the next feed."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import cells
from shelfwright.learning.examples import PredictionResult, report
from shelfwright.operators.calendar import FeedCalendar
from shelfwright.operators.feed import deduplicate_feed
from shelfwright.sources.scratch import materialize_with_metrics

# Features are point-in-time: each uses only the product's rows up to and including the example's feed.
_FEATURES = (
    "ln(quantity)",
    "1 / quantity",
    "log1p(coalesce(usual_sales, 0))",
    "least(coalesce(usual_sales, 0) / quantity, 2)",
    "double(usual_sales is null)",
    "sold_out_share",
)


def predict_stockout(history: DataFrame) -> PredictionResult:
    """Predict the stockout ``probability`` for each in-stock product in the two latest feeds.

    A logistic regression is trained on all earlier feeds. ``sold_out`` is the ground truth from the next feed, where
    available, and ``auc`` is the area under the ROC curve on the second-latest feed.
    If the training set lacks either class, products are ranked by quantity instead, with the lowest stock first.
    """
    calendar = FeedCalendar.of(history)
    train_filter = f"feed_no <= {len(calendar) - 2}"
    examples, has_both_classes = materialize_with_metrics(
        _build_stockout_examples(history, calendar),
        to_train=f"count_if({train_filter} and sold_out) > 0 and count_if({train_filter} and not sold_out) > 0",
        to_score=f"count_if(not {train_filter} and sold_out) > 0 and count_if(not {train_filter} and not sold_out) > 0",
    )
    labelled = examples.withColumn("label", F.expr("double(sold_out)"))
    probability_sql = "1 / (1d + quantity)"
    if has_both_classes["to_train"]:
        probability_sql = _fit(labelled.where(f"{train_filter} and label is not null"))
    scored = labelled.where(f"not {train_filter}").withColumn(
        "probability", F.expr(probability_sql)
    )

    auc = None
    if has_both_classes["to_score"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scored.where("label is not null")
        )
    return report(
        "stockout", scored.select("id", "feed_date", "sold_out", "probability"), auc=auc
    )


def _fit(training: DataFrame) -> str:
    """Train the model and return it as an SQL expression over ``features``."""
    vectors = training.withColumn("features", array_to_vector(F.col("features")))
    model = LogisticRegression(maxIter=15, regParam=1e-4).fit(vectors)
    terms = [
        f"{weight!r}d * features[{index}]"
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    ]
    return f"1 / (1 + exp(-({model.intercept!r}d + {' + '.join(terms)})))"


def _build_stockout_examples(history: DataFrame, calendar: FeedCalendar) -> DataFrame:
    """Build one example per in-stock product per feed, with its ``features`` and, if known, its ``sold_out`` label."""
    window = "over (partition by id order by feed_no)"
    # Units sold per feed. Unknown (null) after a restock or if the product was previously out of stock.
    sales_sql = "if(earlier > 0 and earlier >= quantity, (double(earlier) - quantity) / feeds_between, null)"
    return (
        deduplicate_feed(
            history, per=["feed_date"], quantity=cells.parse_integer("inventory")
        )
        .withColumn("feed_no", calendar.feed_no())
        .selectExpr(
            "*",
            f"lag(quantity) {window} as earlier",
            f"feed_no - lag(feed_no) {window} as feeds_between",
            f"if(lead(feed_no) {window} = feed_no + 1, lead(quantity) {window} <= 0, null) as sold_out",
        )
        .withColumn("sales", F.expr(sales_sql))
        .selectExpr(
            "*",
            f"avg(sales) {window} as usual_sales",
            f"avg(int(quantity <= 0)) {window} as sold_out_share",
        )
        .where("quantity > 0")
        .selectExpr(
            "id",
            "feed_date",
            "feed_no",
            "quantity",
            "sold_out",
            f"array({', '.join(_FEATURES)}) as features",
        )
    )
