"""Ingest, split and saved-model scoring jobs against their SQL statements."""

from __future__ import annotations

import time
import uuid

import pytest

from reelwise.operators.factors import fit_als


def _shuffle_files(spark) -> int:
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).getName().endswith(".data") for i in range(files.size()))


def test_item_blocks_do_not_change_factors(spark):
    rows = [(u, m, float((u * m) % 5 + 1)) for u in range(40) for m in range(u % 7, 30, 3)]
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    fits = [fit_als(train, rank=3, item_blocks=n, checkpoint_interval=c).as_table().collect() for n, c in ((16, 10), (8, 3))]
    first, second = ({(r.kind, r.entity_id): r.factors for r in fit} for fit in fits)
    assert first.keys() == second.keys() and len(first) == 70
    for key, factors in first.items():
        assert factors == pytest.approx(second[key], abs=1e-4)
