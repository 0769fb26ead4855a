"""Queries that train and apply the models on a folder of input tables. Each logs its holdout metrics."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.learning import families, gaps, stockout, tree_repair
from shelfwright.operators.taxonomy import resolve_departments
from shelfwright.sources.tables import Tables


def suggest_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a department for every product, including those with blank or invalid category codes."""
    tables = Tables(spark, data_dir)
    result = gaps.suggest_department(
        tables["product_feed"], resolve_departments(tables["category_feed"])
    )
    return result.predictions.drop("confidence")


def impute_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the main material for every product, including those where it is blank."""
    return gaps.impute_material(Tables(spark, data_dir)["product_feed"]).predictions


def estimate_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a list price for every product, including those whose price is missing or unparseable."""
    return gaps.estimate_list_price(Tables(spark, data_dir)["product_feed"]).predictions


def predict_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next-feed stockout probability for in-stock products in the two latest feeds."""
    return stockout.predict_stockout(
        Tables(spark, data_dir)["feed_history"]
    ).predictions


def cluster_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into 20 clusters by attribute similarity."""
    return families.cluster_products(Tables(spark, data_dir)["product_feed"])


def repair_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a new parent for each orphaned or cyclic branch so that its products can be loaded."""
    tables = Tables(spark, data_dir)
    return tree_repair.propose_parents(
        tables["category_feed"], tables["prior_categories"], tables["product_feed"]
    )
