"""Two-pass external shuffle of a corpus into shards.

Training wants its records in random order, but a corpus does not fit in
memory. The first pass scatters the records by a seeded hash into buckets that
do; the second shuffles each bucket (Fisher-Yates) and writes it. The buckets
one after the other are the random order, dealt out to the shards in turn, so
their numbers of records differ by one at most.

The order depends on the records, the seed and the bucket size alone, not on
the cluster: a lost task makes the same rows again.

* NULL texts have no bytes and are records like others; an empty table gives no rows.
* Rows that agree in key and text are interchangeable.
* Further columns stay, save those named like the result's.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.work_tables import stored
from tillflow.session import new_work_dir
from tillflow.sources.tables import read_table

#: Text bytes of a bucket; a task holds a few times as much.
BUCKET_BYTES = 16 << 20


def shuffled(records: DataFrame, shards: int = 8, seed: int = 1, bucket_bytes: int = BUCKET_BYTES,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the place in the shard's random order."""
    own = records.drop("shard", "slot")
    total = own.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64).alias("n")).first()["n"] or 0
    buckets = max(1, -(-total // bucket_bytes))
    dice = F.xxhash64(F.lit(seed), key, text)
    bucket = F.pmod(dice, F.lit(buckets))
    sizes = own.groupBy(bucket.alias("_bucket")).count()
    parts = F.floor(F.col("_bucket") / 1000)
    before = stored(sizes.groupBy(parts.alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("_bucket", "count"))).alias("sizes"), F.sum("count").alias("n")), "buckets")
    first = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = before.withColumn("first", first).select("first", "sizes", F.posexplode("sizes").alias("at", "one")).select(
        "one._bucket", (F.col("first") + F.aggregate(F.slice("sizes", F.lit(1), F.col("at")), F.lit(0).cast("long"),
                                                     lambda n, size: n + size["count"])).alias("_first"))
    rows = own.withColumns({"_bucket": bucket, "_dice": dice}).join(starts, "_bucket")
    names = own.columns

    def shuffle(bucket_rows: pa.Table) -> pa.Table:
        dealt = np.argsort(bucket_rows["_dice"].to_numpy(), kind="stable")
        number = bucket_rows["_bucket"][0].as_py()
        order = dealt[np.random.default_rng([seed, number]).permutation(len(dealt))]
        place = bucket_rows["_first"][0].as_py() + np.arange(len(order))
        return bucket_rows.select(names).take(pa.array(order)).append_column(
            "shard", pa.array(place % shards, pa.int32())).append_column("slot", pa.array(place // shards, pa.int64()))

    schema = own.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    return rows.groupBy("_bucket").applyInArrow(shuffle, schema)


def write_shards(records: DataFrame, path: str, **options: int) -> DataFrame:
    """Write the shuffled records under ``path``, a folder for each shard; returns them as read from there."""
    frame = shuffled(records, **options)
    frame.write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(frame.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies after the corpus is shuffled and written as 8 shards of equal counts."""
    written = write_shards(read_table(spark, folder, "documents").select("doc_id", "text"),
                           new_work_dir(spark, "shards"), shards=8)
    body = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
