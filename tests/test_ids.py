"""Per-file id offsets: the single-window and the two-level prefix sums agree."""

from __future__ import annotations

from tillflow.operators.ids import file_offsets


def test_two_level_offsets_match_single_window(spark):
    # Made-up per-file row counts for 500 files.
    rows = [(f"dir{i % 7}/f{i:04d}.xml", f"f{i:04d}.xml", (i * 37) % 11) for i in range(500)]
    files = spark.createDataFrame(rows, "path string, name string, n int")
    small, n_small = file_offsets(files, key="path", order=["name", "path"], count="n", start=100)
    large, n_large = file_offsets(files, key="path", order=["name", "path"], count="n", start=100,
                                  partitions=6, small_files=0)
    assert n_small == n_large == 500
    got_small = dict(tuple(r) for r in small.collect())
    got_large = dict(tuple(r) for r in large.collect())
    assert got_small == got_large
    expected, total = {}, 100
    for path, _name, n in sorted(rows, key=lambda r: (r[1], r[0])):
        expected[path] = total
        total += n
    assert got_small == expected
