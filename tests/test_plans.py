"""Physical plans: no row-at-a-time Python, pushed filters, partial aggregation."""

from __future__ import annotations

import pytest

from reelwise.plans import catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ratings_scan_is_pruned_and_filtered(spark, sf001):
    df = catalog.movie_rating_stats(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in text
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating)" in text
    # partial aggregation runs before the shuffle
    assert text.index("HashAggregate") < text.rindex("HashAggregate")
    assert "Exchange" in text
