"""Approximate statistics and a reproducible audit sample over the receipt tables.

The estimates use Spark's mergeable sketches (``percentile_approx`` and
``approx_count_distinct``), so every group is aggregated partially on each
executor before the shuffle and a hot store costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.receipts import canonical_headers
from tillflow.sources.tables import read_table


def basket_value_quantiles_approx_df(header: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of receipt value per store (exact count)."""
    heads = canonical_headers(header, ["store_id", "grand_total"]).where(F.col("grand_total").isNotNull())
    q = F.percentile_approx("grand_total", [0.5, 0.9, 0.99], accuracy)
    agg = heads.groupBy("store_id").agg(F.count("*").alias("receipts"), q.alias("_q"))
    return agg.select("store_id", "receipts",
                      *[F.col("_q")[i].cast("decimal(31,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def basket_value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return basket_value_quantiles_approx_df(read_table(spark, folder, "receipt_header"))


def distinct_items_per_store_month_approx_df(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct items sold per store and month (HyperLogLog++)."""
    pos = positions.where(F.col("item_id").isNotNull() & F.col("receipt_date").isNotNull())
    return pos.groupBy("store_id", F.trunc("receipt_date", "month").alias("month")).agg(
        F.approx_count_distinct("item_id", rsd).alias("distinct_items"))


def distinct_items_per_store_month_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_items_per_store_month_approx_df(read_table(spark, folder, "receipt_positions"))


def stratified_sample(rows: DataFrame, *, stratum: str, unit: list[str], fraction: float,
                      seed: int, bucket_bits: int = 12) -> DataFrame:
    """Exactly ceil(fraction * n) units per stratum, each unit equally likely, repeatable by seed.

    Units are ordered by a seeded 64-bit hash (as unsigned) and the sample is the
    ``k`` smallest per stratum. To keep a hot stratum out of a single task, hashes
    are first counted per (stratum, top ``bucket_bits`` bits): a table of at most
    2**bucket_bits rows per stratum. That gives each stratum's cut bucket; units
    below it are kept as they stream by, and only the cut bucket is ranked.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in unit])
    keyed = rows.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits))
    counts = keyed.groupBy(stratum, "_b").agg(F.count("*").alias("_c"))
    running = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumns({
        "_cum": F.sum("_c").over(running),
        "_k": F.ceil(F.sum("_c").over(Window.partitionBy(stratum)) * F.lit(fraction)).cast("bigint"),
    })
    cut = (counts.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
           .select(F.col(stratum).alias("_s"), F.col("_b").alias("_cut"),
                   (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_take")))
    joined = keyed.join(cut, keyed[stratum].eqNullSafe(cut["_s"])).where(F.col("_b") <= F.col("_cut"))
    below = joined.where(F.col("_b") < F.col("_cut"))
    edge = joined.where(F.col("_b") == F.col("_cut"))
    w = Window.partitionBy("_s", "_cut").orderBy("_h", *unit)
    edge = edge.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_take")).drop("_r")
    return below.unionByName(edge).drop("_h", "_b", "_s", "_cut", "_take")


def receipt_audit_sample_df(header: DataFrame, seed: int = 20240101, fraction: float = 0.01) -> DataFrame:
    """A reproducible one-percent sample of receipts per store."""
    heads = canonical_headers(header, ["store_id"]).select("store_id", "md5", "xml_linenum", "header_id")
    return stratified_sample(heads, stratum="store_id", unit=["md5", "xml_linenum"], fraction=fraction, seed=seed)


def receipt_audit_sample(spark: SparkSession, folder: str, seed: int = 20240101) -> DataFrame:
    return receipt_audit_sample_df(read_table(spark, folder, "receipt_header"), seed)
