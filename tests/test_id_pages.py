"""Pages of ids and bitmaps of imported ids, against plain lists of numbers."""

import random

import pytest
from pyspark.sql import functions as F

from punchflow.operators import incremental
from punchflow.operators.reports import not_imported


@pytest.mark.parametrize("ids", [range(1, 500), [7] * 30 + [9], [5], [], sorted(random.Random(2).sample(range(-10**12, 10**15), 400))])
def test_pages_hold_the_smallest_ids(spark, monkeypatch, ids):
    monkeypatch.setattr(incremental, "ID_RANGES", 10)
    rows = spark.createDataFrame([(i,) for i in ids], "device_log_id long")
    for size in (1, 20, 399, 1000):
        assert [r[0] for r in incremental.smallest_ids(rows, size).collect()] == sorted(ids)[:size]
        end = incremental.page_end(rows, size)
        assert end == (None if len(ids) <= size else sorted(ids)[size - 1])


def test_imported_ids_are_found_in_their_bitmaps(spark):
    pick = random.Random(3)
    ids = [0, 1, 8, 32767, 32768, 32769, 65536, 10**15] + pick.sample(range(10**6), 500)
    taken = set(ids[::2])
    log = spark.createDataFrame([(f"00{i}",) for i in taken] + [("MAN-8",), ("",)], "source_log_id string")
    rows = spark.createDataFrame([(i,) for i in ids], "device_log_id long")
    assert {r[0] for r in not_imported(rows, log).collect()} == set(ids) - taken
    assert not_imported(rows, log.where(F.lit(False))).count() == len(ids)
