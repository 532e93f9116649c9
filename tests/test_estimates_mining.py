"""Samples, approximate quantiles and market baskets against brute-force answers."""

from __future__ import annotations

import itertools
import math
from collections import Counter

from pyspark.sql import functions as F

from compare import spark_bag

from tillflow.operators.receipts import canonical_headers
from tillflow.plans import estimates, mining
from tillflow.sources.tables import read_table


def test_audit_sample_size_and_repeatability(spark, medium):
    header = read_table(spark, medium, "receipt_header")
    sizes = {r["store_id"]: r["count"] for r in canonical_headers(header).groupBy("store_id").count().collect()}
    first = estimates.receipt_audit_sample_df(header, seed=5)
    got = {r["store_id"]: r["count"] for r in first.groupBy("store_id").count().collect()}
    assert got == {s: math.ceil(0.01 * n) for s, n in sizes.items()}
    assert first.select("md5", "xml_linenum").distinct().count() == first.count()
    again = estimates.receipt_audit_sample_df(header, seed=5)
    assert spark_bag(first) == spark_bag(again)


def test_quantiles_within_rank_error(spark, medium):
    header = read_table(spark, medium, "receipt_header")
    result = {r["store_id"]: r for r in estimates.basket_value_quantiles_approx_df(header).collect()}
    values = {}
    for r in canonical_headers(header).where(F.col("grand_total").isNotNull()).select(
            "store_id", "grand_total").collect():
        values.setdefault(r["store_id"], []).append(r["grand_total"])
    for store, vals in values.items():
        vals.sort()
        n = len(vals)
        assert result[store]["receipts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == result[store][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def _positions(spark, baskets):
    # Made-up receipts: each basket is one receipt of sold items.
    rows = []
    for b, items in enumerate(baskets):
        for line, item in enumerate(items):
            rows.append((1, f"m{b}", b, line, "Sale", item))
    return spark.createDataFrame(
        rows, "header_id int, md5 string, xml_linenum int, lineitem_linenum int, lineitem_kind string, item_id string")


def test_frequent_item_sets_and_rules_brute_force(spark):
    baskets = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c", "d"], ["a", "b", "c", "d"], ["d"], ["a"],
               ["b", "d"], ["a", "b", "d"], ["c"]]
    pos = _positions(spark, baskets)
    support = 0.2
    min_count = math.ceil(support * len(baskets))
    counts = Counter()
    for b in baskets:
        s = sorted(set(b))
        for k in range(1, len(s) + 1):
            counts.update(itertools.combinations(s, k))
    want = {k: v for k, v in counts.items() if v >= min_count}
    got = {tuple(r["items"]): r["freq"] for r in mining.frequent_item_sets_df(pos, support).collect()}
    assert got == want
    rules = {(tuple(r["antecedent"]), r["consequent"]): r for r in
             mining.association_rules_df(pos, support, 0.2).collect()}
    for s, f in want.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = f / want[x]
            if conf >= 0.2:
                r = rules.pop((x, y))
                assert abs(r["confidence"] - conf) < 1e-9
                assert abs(r["lift"] - conf / (want[(y,)] / len(baskets))) < 1e-9
                assert abs(r["support"] - f / len(baskets)) < 1e-9
    assert not rules


def test_distinct_items_within_five_percent(spark, medium):
    positions = read_table(spark, medium, "receipt_positions")
    est = {(r["store_id"], r["month"]): r["distinct_items"]
           for r in estimates.distinct_items_per_store_month_approx_df(positions).collect()}
    exact = positions.where(F.col("item_id").isNotNull() & F.col("receipt_date").isNotNull()).groupBy(
        "store_id", F.trunc("receipt_date", "month").alias("month")).agg(F.countDistinct("item_id").alias("n"))
    want = {(r["store_id"], r["month"]): r["n"] for r in exact.collect()}
    assert est.keys() == want.keys()
    assert all(abs(est[k] - n) <= 0.05 * n for k, n in want.items())
