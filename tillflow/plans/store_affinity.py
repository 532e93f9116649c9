"""Which items the customers of each store buy together: association rules per store, all stores in one job.

A global miner can't do this: its one threshold would either miss the sets of
small stores or flood those of large ones. Here sets grow by one item a level,
for all stores at once. A basket is kept as (set found in it, later items), equal
ones with a count. Every level adds up the counts by store and set, so the
baskets of a busy store are spread over all tasks, and only frequent sets grow on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.receipts import RECEIPT_KEY, lowest_id_rows
from tillflow.plans.shredding import materialize
from tillflow.session import new_schema_dir, new_work_dir, prepare, remove_dir
from tillflow.sources.tables import read_table

MIN_BASKETS = 5
ONE_IN = 200
MIN_CONFIDENCE = 0.2


def store_items(positions: DataFrame) -> DataFrame:
    """Each item sold on a receipt in a store, once. ``store`` wraps the store id, so that NULL is a store too."""
    rows = lowest_id_rows(positions.select(*RECEIPT_KEY, "header_id", "store_id", "item_id", "lineitem_kind"))
    return rows.where((F.col("lineitem_kind") == "Sale") & F.col("item_id").isNotNull()).select(
        *RECEIPT_KEY, F.struct("store_id").alias("store"), F.col("item_id").alias("item")).distinct()


def frequent_sets_by_store(items: DataFrame, work: str, min_baskets: int = MIN_BASKETS, one_in: int = ONE_IN) -> DataFrame:
    """Item sets (store, items, freq, baskets) in at least ``min_baskets`` and one in ``one_in`` baskets of their store.

    ``items`` is as :func:`store_items` gives it, ``work`` a folder for the levels. ``items`` of a set are sorted.
    """
    basket = [*RECEIPT_KEY, "store"]
    items = materialize(items, f"{work}/items")
    sizes = materialize(items.select(*basket).distinct().groupBy("store").agg(F.count("*").alias("baskets")), f"{work}/sizes")

    def frequent(counts: DataFrame, level: int) -> DataFrame:
        enough = (F.col("freq") >= min_baskets) & (F.col("freq") * one_in >= F.col("baskets"))
        return materialize(counts.join(sizes, "store").where(enough), f"{work}/sets-{level}")

    level = 1
    found = [frequent(items.groupBy("store", F.array("item").alias("items")).agg(F.count("*").alias("freq")), level)]
    single = found[0].select("store", F.col("items")[0].alias("item"))
    # Baskets of frequent items alone; equal ones of a store count together from here on.
    grown = (items.join(single, ["store", "item"], "left_semi").groupBy(*basket)
             .agg(F.array_sort(F.collect_list("item")).alias("later"))
             .groupBy("store", F.array().cast("array<string>").alias("items"), "later").agg(F.count("*").alias("n")))
    while True:
        each = grown.select("store", "n", "items", "later", F.posexplode("later").alias("at", "item")).select(
            "store", "n", F.concat("items", F.array("item")).alias("items"),
            F.slice("later", F.col("at") + 2, F.size("later")).alias("later"))
        if level > 1:
            found.append(frequent(each.groupBy("store", "items").agg(F.sum("n").alias("freq")), level))
        if found[-1].isEmpty():
            return reduce(DataFrame.unionByName, found)
        grown = materialize(
            each.where(F.size("later") > 0).join(found[-1].select("store", "items"), ["store", "items"], "left_semi")
            .groupBy("store", "items", "later").agg(F.sum("n").alias("n")), f"{work}/grown-{level}")
        level += 1


def rules_by_store(sets: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules X -> y from every frequent set X + y, with confidence, lift and support within their store."""
    counts = sets.select("store", "items", "freq")
    split = sets.where(F.size("items") > 1).select("store", "items", "freq", "baskets", F.explode("items").alias("consequent"))
    split = split.select("store", "freq", "baskets", "consequent", F.array("consequent").alias("single"),
                         F.array_remove("items", F.col("consequent")).alias("antecedent"))
    rules = (split.join(counts.select("store", F.col("items").alias("antecedent"), F.col("freq").alias("freq_x")),
                        ["store", "antecedent"])
             .join(counts.select("store", F.col("items").alias("single"), F.col("freq").alias("freq_y")), ["store", "single"]))
    confidence = F.col("freq") / F.col("freq_x")
    return rules.where(confidence >= min_confidence).select(
        F.col("store.store_id").alias("store_id"), "antecedent", "consequent", confidence.alias("confidence"),
        (confidence / (F.col("freq_y") / F.col("baskets"))).alias("lift"), (F.col("freq") / F.col("baskets")).alias("support"))


def item_affinity_by_store(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """Association rules per store over all its receipts, written as a table."""
    prepare(spark)
    work = new_work_dir(spark, "affinity")
    sets = frequent_sets_by_store(store_items(read_table(spark, folder, "receipt_positions")), work)
    rules = materialize(rules_by_store(sets), f"{target_dir or new_schema_dir(spark, 'affinity')}/item_rules")
    remove_dir(spark, work)
    return rules
