"""The star schema against plain SQL, and the rules of each store against counting every set."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from compare import assert_same, duckdb_rows
from tillflow.plans import star_schema, store_affinity
from tillflow.session import new_schema_dir


@pytest.mark.parametrize("name", ["small", "odd"])
def test_star_schema_keeps_every_fact(spark, request, name):
    folder, base = request.getfixturevalue(name), new_schema_dir(spark, "t_star")
    got = star_schema.sales_star_schema(spark, folder, base)
    assert_same(got, duckdb_rows(folder, star_schema.SALES_STAR_SCHEMA_SQL, ["receipt_positions"]))
    facts = spark.read.parquet(f"{base}/fact_sales")
    for dimension in star_schema.DIMENSIONS:
        members = spark.read.parquet(f"{base}/dim_{dimension}")
        key = f"{dimension}_key"
        assert members.select(key).distinct().count() == members.count()
        assert facts.join(members, key, "left_anti").isEmpty()


def test_star_schema_of_many_lines_is_spread_over_more_tasks(spark, odd, monkeypatch):
    monkeypatch.setattr(star_schema, "LINES_PER_TASK", 100)
    tasks, unique = [], star_schema.lowest_id_rows

    def watched(positions):
        tasks.append(positions.rdd.getNumPartitions())
        return unique(positions)

    monkeypatch.setattr(star_schema, "lowest_id_rows", watched)
    got = star_schema.sales_star_schema(spark, odd, new_schema_dir(spark, "t_star_tasks"))
    assert_same(got, duckdb_rows(odd, star_schema.SALES_STAR_SCHEMA_SQL, ["receipt_positions"]))
    lines = spark.read.parquet(f"{odd}/receipt_positions.parquet").count()
    assert tasks[0] >= lines / 100


def _rules(rows):
    """Rules by counting all sets of up to four items in every basket, without any pruning."""
    baskets, out = defaultdict(set), []
    for receipt, store, item in rows:
        baskets[store, receipt].add(item)
    sizes, freq = Counter(store for store, _ in baskets), Counter()
    for (store, _), items in baskets.items():
        freq.update((store, s) for k in range(1, 5) for s in combinations(sorted(items), k))
    for (store, items), n in freq.items():
        if len(items) == 1 or n < 5 or n * 200 < sizes[store]:
            continue
        for y in items:
            x = tuple(i for i in items if i != y)
            confidence = n / freq[store, x]
            if confidence >= 0.2:
                out.append((store, x, y, confidence, confidence / (freq[store, (y,)] / sizes[store]), n / sizes[store]))
    return out


def test_rules_of_each_store_match_counting(spark, tmp_path):
    # Made-up sales: store 1 is busy, store 2 small, and NULL a store of its own.
    rows = [(r, store, item) for store, receipts in ((1, 1300), (2, 12), (None, 9)) for r in range(receipts)
            for item in {f"i{r % 3}", f"i{r % 4}", f"i{r * r % 7}", "é" if r % 200 == 0 else "Z"}]
    items = spark.createDataFrame([("m", r, (store,), item) for r, store, item in rows],
                                  "md5 string, xml_linenum int, store struct<store_id: int>, item string")
    sets = store_affinity.frequent_sets_by_store(items, str(tmp_path / "work"))
    want = _rules(rows)
    assert {store for store, *_ in want} == {1, 2, None} and max(len(x) for _, x, *_ in want) == 3
    assert_same(store_affinity.rules_by_store(sets), want)


@pytest.mark.parametrize("name", ["small", "odd"])
def test_rules_have_one_row_each(spark, request, name):
    rules = store_affinity.item_affinity_by_store(spark, request.getfixturevalue(name))
    assert rules.groupBy("store_id", "antecedent", "consequent").count().where("count > 1").isEmpty()
    assert rules.where("confidence < 0.2 OR confidence > 1 OR support > confidence").isEmpty()
