"""Dense indexes and hash splits do not depend on how the data is partitioned."""

from __future__ import annotations

import pytest

from reelwise.operators.indexing import dense_index


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_dense_index_is_gap_free_for_any_partitioning(spark, parts):
    # made-up sparse ids with repeats, nulls and values beyond 32 bits
    ids = [(i * 7919 + (2**33 if i % 4 == 0 else 0),) for i in range(500)] + [(5,), (5,), (None,)]
    df = spark.createDataFrame(ids, "id long").repartition(parts)
    got = sorted((r.id, r.idx) for r in dense_index(df, "id", partitions=parts).collect())
    expected = list(enumerate(sorted({i for (i,) in ids if i is not None})))
    assert got == [(v, k) for k, v in expected]
