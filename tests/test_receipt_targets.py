"""Target rows made from whole receipts: the same as from their staging rows, without moving any lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import spark_bag
from tillflow.operators import targets
from tillflow.plans import load
from tillflow.plans.shredding import materialize, numbered_receipts, parse_files, receipt_lines
from tillflow.session import new_work_dir
from tillflow.sources.files import files_table


@pytest.mark.parametrize("profile", ["compat", "corrected"])
def test_receipts_give_the_rows_of_their_staging_lines(spark, odd, profile):
    work = new_work_dir(spark, "t_receipts")
    parsed = materialize(parse_files(files_table(spark, odd), elements=False), f"{work}/parsed")
    receipts = numbered_receipts(parsed, profile, 100, work)
    staging = materialize(receipt_lines(receipts, profile), f"{work}/staging")
    headers = load.receipt_headers(receipts, profile, f"{work}/none", None, work)[0]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, 20_000)
    try:
        for target in ("header", "positions", "tender"):
            rows = targets.receipt_candidates(receipts, target, profile, headers)
            assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
            assert spark_bag(rows) == spark_bag(targets.target_candidates(staging, target, profile))
            quick = targets.receipt_candidates(receipts, target, profile, headers, reasons=False)
            assert spark_bag(quick) == spark_bag(rows.withColumn("failed", F.size("failures") > 0).drop("failures"))
    finally:
        spark.conf.set(threshold, before)
