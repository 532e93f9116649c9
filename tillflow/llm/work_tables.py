"""Intermediate results written to the cluster's shared checkpoint folder.

A written table cuts the lineage: what follows reads files that outlive any
executor, and Spark plans its joins with the table's real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import new_work_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` under ``spark.checkpoint.dir`` and return it as read from there.

    The folder is new for each call. It must outlive this call, as the returned
    frame reads it; clear it with the other checkpoints of the application.
    """
    spark: SparkSession = frame.sparkSession
    path = new_work_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
