"""Jobs about products: their features, what announces a purchase, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators import journeys, products
from shopcast.periods import TRAIN_FEATURES
from shopcast.runtime import fresh_path
from shopcast.sources.sinks import write_parquet
from shopcast.sources.tables import read_table


def product_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browsing, sales and comment scores per product over the training feature range."""
    feeds = [read_table(spark, data_dir, name) for name in ("user_action", "user_order", "user_comment_score")]
    return products.product_features(*feeds, TRAIN_FEATURES)


def purchase_browse_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every purchase, what the shopper did with the product in the 90 days before."""
    return journeys.purchase_browse_history(read_table(spark, data_dir, "user_order"), read_table(spark, data_dir, "user_action"))


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sets of products that are often in one order, and return the rules between them."""
    path = fresh_path(spark, "frequent_product_sets")
    write_parquet(products.frequent_product_sets(read_table(spark, data_dir, "user_order")), path)
    return products.product_rules(spark.read.parquet(path))
