"""Poster files, placeholders, network inputs and stored vectors."""

from __future__ import annotations

import struct
import zlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelwise.plans import posters as P
from tests.conftest import assert_matches_sql


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def make_png(width, height, color_type, pixel, filters=(0,)):
    """A PNG built with zlib and struct; ``pixel(x, y, c)`` gives each sample."""
    channels = {0: 1, 2: 3, 6: 4}[color_type]
    raw = bytearray()
    for y in range(height):
        f = filters[y % len(filters)]
        row = [pixel(x, y, c) for x in range(width) for c in range(channels)]
        if f == 1:  # Sub filter: store differences to the pixel on the left
            enc = [(row[i] - (row[i - channels] if i >= channels else 0)) & 0xFF for i in range(len(row))]
        else:
            enc = row
        raw += bytes([f]) + bytes(enc)
    ihdr = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(bytes(raw))) + _chunk(b"IEND", b"")


def rule(item):
    return lambda x, y, c: (item * 7 + y * 5 + x * 3 + c * 11) % 256


@pytest.fixture()
def poster_rows(spark):
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 2, 1)
    rows = [
        ("/mnt/posters/w185/0000007.png", t1, make_png(4, 6, 2, rule(7))),
        ("/mnt/posters/w185/old/0000007.png", t2, make_png(3, 5, 2, rule(8))),
        ("/mnt/posters/w185/0000009.png", t2, b""),
        ("/mnt/posters/w185/0000010.png", t1, b"<html>not found</html>"),  # made-up error page
        ("/mnt/posters/w185/12345678.png", t1, make_png(2, 3, 0, lambda x, y, c: 50 + x + y)),
    ]
    return spark.createDataFrame(
        [(p, t, len(b), bytearray(b)) for p, t, b in rows],
        "path string, modified_at timestamp, length bigint, content binary",
    )


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vector_jobs_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(P.validate_poster_vectors(spark, data_dir), data_dir, P.VALIDATE_POSTER_VECTORS_SQL)
    assert_matches_sql(P.latest_poster_vectors(spark, data_dir), data_dir, P.LATEST_POSTER_VECTORS_SQL)


def test_poster_coverage_adds_up(spark, sf001):
    (r,) = P.poster_coverage(spark, sf001).collect()
    assert r.n_file + r.n_placeholder == r.n_entries
    assert r.n_tv <= r.n_entries and r.n_url <= r.n_entries and r.n_vector <= r.n_entries


def test_every_linked_or_downloaded_poster_is_embedded(spark, sf001):
    links = spark.read.parquet(f"{sf001}/movie_links.parquet").collect()
    files = spark.read.parquet(f"{sf001}/poster_files.parquet").select("path").collect()
    expected = {str(r.ext_id).zfill(7) for r in links} | {r.path.split("/")[-1].removesuffix(".png") for r in files}
    emb = P.embed_poster_files(spark, sf001).collect()
    keys = [r.ext_key for r in emb]
    assert expected <= set(keys) and len(keys) == len(set(keys))
    assert all(len(r.features) == 1152 and min(r.features) >= 0 for r in emb)


def test_files_are_chosen_before_their_pixels_are_decoded(spark, sf001):
    from reelwise.plans.posters import poster_images_of

    plan = poster_images_of(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    moved = [line for line in plan.splitlines() if "Aggregate" in line or "Join" in line]
    assert moved and not any("pixels" in line for line in moved)


def _rows_by_task(df):
    sizes = df.groupBy(F.spark_partition_id()).count().collect()
    return sorted(r["count"] for r in sizes)


def _mean(batch):
    return batch.mean(axis=(1, 2))
