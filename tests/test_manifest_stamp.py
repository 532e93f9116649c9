"""Stamping the manifest changes the load time of every row and nothing else."""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_rows
from tillflow.plans import listing


@pytest.mark.parametrize("name", ["small", "odd"])
def test_every_row_gets_one_load_time(spark, request, name):
    folder = request.getfixturevalue(name)
    stamped = listing.manifest_mark_loaded(spark, folder)
    assert stamped.columns == ["id", "file_name", "file_size", "last_changed", "loaded"]
    times = stamped.select("loaded").distinct().collect()
    assert len(times) == 1 and times[0]["loaded"] is not None
    assert_same(stamped.drop("loaded"),
                duckdb_rows(folder, "SELECT id, file_name, file_size, last_changed FROM load_ledger", ["load_ledger"]))
