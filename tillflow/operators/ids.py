"""Dense, repeatable row ids that follow file order and document order.

Parquet tables have no identity columns and ``monotonically_increasing_id``
depends on partitioning. Ids here are ``start + (rows of all earlier files) +
(row number within the file)``, files ordered by name then path. Rows are
numbered within their file while parsing, so the only global step is a running
total over one row per file, computed as a two-level prefix sum:

1. range-partition the per-file counts by file order and pin the partition ids
   with a reliable checkpoint;
2. running totals inside each partition (a window per partition id);
3. running totals of the partition sums (one row per partition, so the single
   partition this step uses holds at most ``spark.sql.shuffle.partitions`` rows).

Up to ``small_files`` files (checked by counting, 200,000 by default) the
running total is a single window over one row per file instead, a bounded
task. The per-file offsets are then joined to the rows: broadcast when there are
at most ``broadcast_files`` files, a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import checkpoint_root

# Files whose running total is one window.
DEFAULT_SMALL_FILES = 200_000
# Files whose offsets are broadcast: some 170 bytes each in memory, about 340 MB at most.
# Joining by a shuffle instead moves every receipt with its lines.
DEFAULT_BROADCAST_FILES = 2_000_000


def file_offsets(files: DataFrame, *, key: str, order: list[Column | str], count: str,
                 start: int | Column = 0, partitions: int | None = None,
                 small_files: int = DEFAULT_SMALL_FILES) -> tuple[DataFrame, int]:
    """(offsets, number of files): offsets are (key, _offset), ``start`` plus the
    total ``count`` of all files before this one.

    The files are counted first. Up to ``small_files`` files (a checked bound),
    the running total is one window over one row per file; above it, the
    two-level prefix sum described in the module is used.
    """
    spark = files.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    base = files.select(F.col(key), *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], F.col(count).alias("_n"))
    okeys = [f"_o{i}" for i in range(len(order_cols))]
    start_col = start if isinstance(start, Column) else F.lit(start)
    n_files = base.count()
    if n_files <= small_files:
        running = Window.orderBy(*okeys).rowsBetween(Window.unboundedPreceding, -1)
        return base.select(key, (start_col + F.coalesce(F.sum("_n").over(running), F.lit(0)))
                           .cast("bigint").alias("_offset")), n_files
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = base.repartitionByRange(n, *okeys).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    within_w = Window.partitionBy("_pid").orderBy(*okeys).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within_w), F.lit(0)))
    totals = ranged.groupBy("_pid").agg(F.sum("_n").alias("_tot"))
    prefix_w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select("_pid", F.coalesce(F.sum("_tot").over(prefix_w), F.lit(0)).alias("_pbefore"))
    return within.join(F.broadcast(prefix), "_pid").select(
        key, (start_col + F.col("_pbefore") + F.col("_before")).cast("bigint").alias("_offset")), n_files


def number_rows(rows: DataFrame, offsets: DataFrame, *, key: str, local: str, id_col: str,
                n_files: int, broadcast_files: int = DEFAULT_BROADCAST_FILES) -> DataFrame:
    """Add ``id_col = _offset + local`` by joining the per-file offsets on ``key``.

    The offsets are broadcast when there are at most ``broadcast_files`` files.
    """
    side = F.broadcast(offsets) if n_files <= broadcast_files else offsets
    return rows.join(side, key).withColumn(id_col, (F.col("_offset") + F.col(local)).cast("bigint")).drop("_offset")


def sequential_ids(rows: DataFrame, *, key: str, order: list[Column | str], start: int = 0,
                   id_col: str = "id") -> DataFrame:
    """Ids start + 1, 2, ... over ``rows`` in ``order`` (``key`` unique per row)."""
    ones = rows.select(key, *[c for c in order if isinstance(c, str) and c != key]).withColumn("_one", F.lit(1))
    offsets, n_files = file_offsets(ones, key=key, order=order, count="_one", start=start)
    return number_rows(rows.withColumn("_local", F.lit(1)), offsets, key=key, local="_local",
                       id_col=id_col, n_files=n_files).drop("_local")
