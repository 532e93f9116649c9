"""Market-basket analysis: frequent item sets and association rules.

Baskets are the distinct items of each receipt's sales. Mining uses Spark ML's
FP-growth (parallel FP-growth: items are counted in one pass, then conditional
trees are grown per item group on the executors). Its minimum count is
``ceil(min_support * baskets)``, the threshold the reports need.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.receipts import RECEIPT_KEY, canonical_positions
from tillflow.sources.tables import read_table

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.2


def baskets(positions: DataFrame) -> DataFrame:
    """One row per receipt with at least one sale: its distinct item ids."""
    sales = canonical_positions(positions).where(
        (F.col("lineitem_kind") == "Sale") & F.col("item_id").isNotNull())
    return sales.groupBy(*RECEIPT_KEY).agg(F.collect_set("item_id").alias("items"))


def _model(positions: DataFrame, min_support: float, min_confidence: float):
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(baskets(positions))


def frequent_item_sets_df(positions: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Item sets contained in at least ``ceil(min_support * baskets)`` baskets."""
    model = _model(positions, min_support, MIN_CONFIDENCE)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def frequent_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_item_sets_df(read_table(spark, folder, "receipt_positions"))


def association_rules_df(positions: DataFrame, min_support: float = MIN_SUPPORT,
                         min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules X -> y from frequent item sets with confidence, lift and support."""
    model = _model(positions, min_support, min_confidence)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        "confidence", "lift", "support")


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return association_rules_df(read_table(spark, folder, "receipt_positions"))
