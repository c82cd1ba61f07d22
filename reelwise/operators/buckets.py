"""Keyed tables in hash buckets: an update rewrites only the buckets that it touches.

``<root>/rows`` holds the rows, in one folder per write and bucket that is never
changed again. ``<root>/current`` is a small table, in versions, of the folder
that holds each bucket at present. Writing its next version is what commits an
update: until then, and if a write fails, readers see the table as it was. An
update that is repeated under the same version starts from the version before,
so a restarted job loses nothing and counts nothing twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from reelwise.operators import snapshots
from reelwise.session import checkpointed


@dataclass
class BucketTable:
    """The table below ``root`` with the columns of ``schema``, bucketed by its column ``key``.

    ``buckets`` must not change once the table has rows.
    """

    spark: SparkSession
    root: str
    key: str
    schema: StructType
    buckets: int = 64

    def version(self) -> int | None:
        """Number of the last committed update."""
        return snapshots.latest_version(self.spark, f"{self.root}/current")

    def folders(self, before: int | None = None) -> dict[int, str]:
        """The folder of each bucket that has rows, at present or before version ``before``."""
        versions = snapshots.committed_versions(self.spark, f"{self.root}/current")
        versions = [v for v in versions if before is None or v < before]
        if not versions:
            return {}
        rows = self.spark.read.schema("bucket int, folder string").parquet(f"{self.root}/current/v={versions[-1]}")
        return {r["bucket"]: r["folder"] for r in rows.collect()}  # one row per bucket

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of all buckets, or of those named."""
        folders = self.folders(before)
        paths = [path for b, path in sorted(folders.items()) if buckets is None or b in set(buckets)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall in."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def replace(self, rows: DataFrame, buckets: list[int] | None = None, version: int | None = None) -> None:
        """Make ``rows`` the whole content of ``buckets`` (of the table if None) and leave the others alone."""
        version = version if version is not None else (-1 if (last := self.version()) is None else last) + 1
        written = f"{self.root}/rows/{version}-{uuid.uuid4().hex[:12]}"
        dealt = rows.select(*self.schema.names, self.bucket().alias("_bucket")).hint("rebalance", "_bucket")
        dealt.write.partitionBy("_bucket").parquet(written)
        found = self.spark.read.schema(StructType([*self.schema.fields]).add("_bucket", IntegerType())).parquet(written)
        folders = {} if buckets is None else {b: f for b, f in self.folders(version).items() if b not in set(buckets)}
        folders |= {r[0]: f"{written}/_bucket={r[0]}" for r in found.select("_bucket").distinct().collect()}
        current = self.spark.createDataFrame(sorted(folders.items()), "bucket int, folder string")
        snapshots.write_version(current.coalesce(1), f"{self.root}/current", version)

    def update(
        self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None
    ) -> list[int]:
        """Replace each bucket that ``changes`` touch by ``merge(its rows, changes)``; returns these buckets."""
        changes = checkpointed(changes)
        touched = self.touched(changes)
        if touched:
            self.replace(merge(self.read(touched, version), changes), touched, version)
        return touched
